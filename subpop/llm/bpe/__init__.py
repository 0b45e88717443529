"""Byte-level BPE encoding and decoding that match the output of the ``tokenizers`` library."""

from subpop.llm.bpe.codec import decode, encode
from subpop.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "decode", "encode"]
