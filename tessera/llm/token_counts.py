"""Token counts under a unigram vocabulary, with one search for all words that begin alike.

The best split of a word into pieces builds on the best splits of its prefixes.
The distinct words of a batch are put in sorted order, which walks their trie
depth first: a word's prefix that the one before it shares is already solved,
and only its remaining characters are.  Each word's count is kept at its end.
"""

from __future__ import annotations

import math
import os.path
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import text_slices

SPACE = "▁"


class UnigramPieces:
    """Pieces with log probabilities, and the counts of the words split so far."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """The number of pieces in the best split of each word.

        Of splits with equal scores, the one whose last piece is shortest wins,
        and so on to the front.  A character that no piece covers counts as one
        piece for each of its UTF-8 bytes.
        """
        get, longest, unknown = self.scores.get, self.longest, self.unknown
        best, pieces = [0.0], [0]
        before, found = "", {}
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                top, count = best[end - 1] + unknown * size, pieces[end - 1] + size
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    score = get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, pieces[start] + 1
                best.append(top)
                pieces.append(count)
            found[word] = pieces[-1]
            before = word
        return found


@cache
def read_pieces(model_file: str) -> UnigramPieces:
    """The pieces of a SentencePiece vocabulary, by rank.

    The file lists pieces from frequent to rare without probabilities, so each
    gets that of Zipf's law: the logarithm of one over its rank.
    """
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [
        i
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return UnigramPieces({vocabulary.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ids, 1)})


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of words and of unigram tokens of each document.

    Words are what white space separates, each with the vocabulary's space mark
    before it.  ``model_file`` must be readable under the same path on every
    executor.  Returns ``id``, ``n_words`` and ``n_tokens``; null, empty and
    blank texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = read_pieces(model_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in text_slices(texts, 16 << 20):
                words = [(t or "").split() for t in texts[lo:hi]]
                found = pieces.counts({SPACE + w for w in set().union(*words)})
                tokens = {w[1:]: n for w, n in found.items()}
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        pa.array(map(len, words), pa.int64()),
                        pa.array((sum(map(tokens.__getitem__, w)) for w in words), pa.int64()),
                    ],
                    names=["id", "n_words", "n_tokens"],
                )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "id long, n_words long, n_tokens long"
    )
