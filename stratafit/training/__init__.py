"""Stratified stochastic gradient descent.

Implements the method of Gemulla, Nijkamp, Haas and Sismanis, "Large-Scale Matrix Factorization with
Distributed Stochastic Gradient Descent" (KDD 2011): matrix blocks that share no users or items are
trained in parallel, with exactly the same result as training them sequentially.
"""
