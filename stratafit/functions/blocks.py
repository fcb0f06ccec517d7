"""Grid partitioning of the rating matrix into blocks and strata."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class BlockAxis:
    """Range partitioning of ids ``1..size`` into near-equal blocks, with larger blocks first."""

    size: int
    num_blocks: int

    def block_of(self, id_column: str) -> Column:
        """Return the zero-based index of the block containing an id."""
        base_length, remainder = divmod(self.size, self.num_blocks)
        # Each quotient is exact for its own block size and never overestimates for the other.
        long_block_index = f"({id_column} - 1) div {base_length + 1}"
        short_block_index = f"({id_column} - 1 - {remainder}) div {max(base_length, 1)}"
        return expr(f"int(greatest({long_block_index}, {short_block_index}))")

    def first_id(self, block_column: str) -> Column:
        """Return the smallest id in a block."""
        base_length, remainder = divmod(self.size, self.num_blocks)
        return expr(
            f"{block_column} * {base_length}L + least({block_column}, {remainder}) + 1"
        )

    def length(self, block_column: str) -> Column:
        """Return the number of ids in a block, which can be 0 if there are more blocks than ids."""
        base_length, remainder = divmod(self.size, self.num_blocks)
        return expr(f"{base_length}L + int({block_column} < {remainder})")


@dataclass(frozen=True)
class BlockGrid:
    """A ``num_blocks`` x ``num_blocks`` partitioning of a matrix sized by its maximum ids."""

    max_user_id: int
    max_item_id: int
    num_blocks: int

    def __post_init__(self) -> None:
        if self.num_blocks < 1:
            raise ValueError(f"num_blocks must be at least 1, got {self.num_blocks}")

    @property
    def users(self) -> BlockAxis:
        """The user (row) axis."""
        return BlockAxis(self.max_user_id, self.num_blocks)

    @property
    def items(self) -> BlockAxis:
        """The item (column) axis."""
        return BlockAxis(self.max_item_id, self.num_blocks)

    def stratum(self) -> Column:
        """Return the stratum (wrapped diagonal) index for ``user_block`` and ``item_block``."""
        return expr(f"pmod(user_block - item_block, {self.num_blocks})")
