"""Counting a SentencePiece BPE model's tokens without encoding each text.

No piece of such a model has a blank after another sign, nor a line break beside one, so merges never
cross the start of a word or a line. Words can be counted one by one. Most are a piece of their own that
is proven, once for each model, to encode alone as one token; those count as one. The model merges only
the rest, and remembers the count of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts a worker remembers; then it starts anew.
MOST_WORDS = 1_000_000
_BLANK = "▁"
_SPACED = re.compile(r" *[^ ]+| +$")


class WordTokens(dict):
    """Tokens of a word, or of a line break with the word behind it, as it stands within a text."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        #: Whether words are independent: if not, whole texts are encoded.
        self.apart = not any(re.search(f"[^{_BLANK}]{_BLANK}|.\n|\n.", p) for p in pieces)
        words = [p[1:] for p in pieces if p[:1] == _BLANK and len(p) > 1 and _BLANK not in p[1:]]
        self.whole = {w: 1 for w, ids in zip(words, self.model.encode(words), strict=True) if len(ids) == 1}
        self.whole[""] = 1  # a blank at the end of a text
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
            self.update(self.whole)
        # The model puts a blank before a text; a line break within one has none.
        n = self[word] = len(self.model.encode(word)) - (word[:1] == "\n")
        return n

    def count(self, text: str) -> int:
        if not self.apart or _BLANK in text:
            return len(self.model.encode(text))
        if "  " in text or " \n" in text or text[:1] in " \n" or text[-1:] == " ":
            return sum(self[part[1:]] + (part[1:2] == "\n") for part in _SPACED.findall(" " + text)) if text else 0
        return sum(map(self.__getitem__, text.replace("\n", " \n").split(" ")))


@lru_cache(maxsize=1)
def word_tokens(model_file: str) -> WordTokens:
    return WordTokens(model_file)


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    The model file must be readable at this path in every Python process. A null text counts as empty. Repeated
    rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(model_file)
        for batch in batches:
            counts = pa.array([tokens.count(t or "") for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], names=["doc_id", "n_bytes", "n_tokens"])

    sized = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    kind = sized.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
