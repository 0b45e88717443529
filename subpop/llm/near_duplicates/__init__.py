"""Group near-duplicate documents using SuperMinHash signatures of their word shingles."""

from subpop.llm.near_duplicates.grouping import (
    drop_near_duplicates,
    group_near_duplicates,
)
from subpop.llm.near_duplicates.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "group_near_duplicates"]
