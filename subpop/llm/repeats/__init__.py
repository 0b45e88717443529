"""Exact substring deduplication: remove passages that also occur in a document with a smaller ID.

Repeats are found by bounded interval expansion on a Burrows-Wheeler transform (``bwt``). The
transform of a whole corpus would not fit on one machine, so ``routing`` first splits the texts into
segments such that identical windows land in the same group, and ``matching`` transforms one block
of groups at a time.
"""

from subpop.llm.repeats.removal import find_repeats, remove_repeats, without_spans
from subpop.llm.repeats.routing import Search

__all__ = ["Search", "find_repeats", "remove_repeats", "without_spans"]
