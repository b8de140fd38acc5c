"""Find principals with identical or similar sets of readable tables."""

from fractions import Fraction

from pyspark.sql import DataFrame

from grantlens.model import PRINCIPAL_KEY
from grantlens.operators.sets import equal_sets, similar_sets
from grantlens.operators.staging import checkpoint
from grantlens.plans.bitmaps import BLOCK_KEY


def build_access_profiles(blocks: DataFrame) -> DataFrame:
    """Group readers by their exact set of readable tables; return each with its group's size and first principal."""
    return equal_sets(
        blocks, PRINCIPAL_KEY, [*BLOCK_KEY, "readable"], "sum(bit_count(readable))"
    ).selectExpr(
        *PRINCIPAL_KEY,
        "set_size AS table_count",
        "copies AS profile_size",
        "leader.principal_type AS leader_type",
        "leader.principal_id AS leader_id",
    )


def find_similar_readers(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of principals whose readable tables have a Jaccard similarity of at least ``threshold``."""
    read_bitmaps = checkpoint(blocks.select(*PRINCIPAL_KEY, *BLOCK_KEY, "readable"))
    return similar_sets(
        read_bitmaps, PRINCIPAL_KEY, BLOCK_KEY, threshold, word="readable"
    ).selectExpr(
        "a.principal_type AS type_a",
        "a.principal_id AS id_a",
        "b.principal_type AS type_b",
        "b.principal_id AS id_b",
        "similarity",
    )
