"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; a pass over
its positions keeps the best score and the number of pieces of the best
segmentation so far. Of equal scores the one whose last piece starts earliest
wins, as in the tokenizer libraries. Pieces never span a word's start, so each
distinct word is segmented once and its count remembered.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for the space before a word in SentencePiece vocabularies.
SPACE = "▁"
#: How far below the worst piece the score of an unknown character lies.
UNKNOWN_PENALTY = 10.0
#: Words remembered per task before the memory is emptied.
REMEMBERED_WORDS = 1_000_000


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Ordinary pieces and scores of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]


class PieceCounter:
    """Counts the pieces of the best segmentation; unknown characters count one piece per UTF-8 byte."""

    def __init__(self, pieces: Sequence[tuple[str, float]]) -> None:
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.counts: dict[str, int] = {}

    def segment(self, word: str) -> int:
        """Number of pieces of the best segmentation of a word that starts with SPACE."""
        best, pieces = [0.0], [0]
        matches = self.matches.iter(word)
        end, piece = next(matches, (-1, None))
        for i, char in enumerate(word):
            top, count, single = None, 0, False
            while end == i:  # longest first, so an equal score keeps the earlier start
                length, score = piece
                score += best[i + 1 - length]
                single |= length == 1
                if top is None or score > top:
                    top, count = score, pieces[i + 1 - length] + 1
                end, piece = next(matches, (-1, None))
            if not single and (top is None or best[i] + self.unknown > top):
                top, count = best[i] + self.unknown, pieces[i] + len(char.encode())
            best.append(top)
            pieces.append(count)
        return pieces[-1]

    def count(self, text: str) -> int:
        """Pieces of a text; each space starts a word, and so does a text that has none in front."""
        if not text:
            return 0
        counts = self.counts
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        try:
            return sum(map(counts.__getitem__, words))
        except KeyError:
            if len(counts) > REMEMBERED_WORDS:
                counts.clear()
            for word in {w for w in words if w not in counts}:
                counts[word] = self.segment(SPACE + word)
            return sum(map(counts.__getitem__, words))


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_chars`` of every row, over its whole text.

    Null and empty texts have no tokens. Other columns are ignored. The
    vocabulary, whose size does not depend on the data, is read on the driver
    and sent to the executors.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([counter.count(t) for t in texts], pa.int64()), pa.array([len(t) for t in texts], pa.int64())],
                ["doc_id", "n_tokens", "n_chars"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(count, "doc_id long, n_tokens long, n_chars long")
