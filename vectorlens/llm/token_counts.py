"""Token counts of texts under a unigram vocabulary, computed once per shared word prefix.

Distinct words go into a trie.  Each node holds the best score of any cut of its
prefix into vocabulary pieces, and how many pieces that cut has; a word that shares
a prefix with an earlier one starts where that ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlens.llm.text import blocks

SPACE = "▁"  # stands for the space before a word


class Trie(dict):
    """Number of tokens of each word; a missing word is inserted and scored.

    ``pieces`` maps pieces to scores.  A character in no piece costs more than any
    piece and counts as its UTF-8 bytes.  Ties go to the fewer tokens.  ``size``
    bounds the nodes held; beyond it the trie starts afresh.
    """

    def __init__(self, pieces: dict[str, float], size: int = 1 << 20):
        super().__init__()
        self.pieces, self.size = pieces, size
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.child: dict[int, int] = {}
        self.best: list[tuple[float, int]] = [(0.0, 0)]  # score and number of tokens of each node

    def __missing__(self, word: bytes) -> int:
        if len(self.best) > self.size:
            self.clear()
            self.child, self.best = {}, [(0.0, 0)]
        text = SPACE + word.decode()
        scores, counts = [0.0], [0]
        node, child, best, piece = 0, self.child, self.best, self.pieces.get
        for i, char in enumerate(text, 1):
            edge = node << 21 | ord(char)
            node = child.get(edge, 0)
            if not node:
                top, fewest = scores[-1] + self.unknown, counts[-1] + len(char.encode())
                for j in range(i - self.longest if i > self.longest else 0, i):
                    value = piece(text[j:i])
                    if value is not None:
                        value += scores[j]
                        if value > top or (value == top and counts[j] + 1 < fewest):
                            top, fewest = value, counts[j] + 1
                node = child[edge] = len(best)
                best.append((top, fewest))
            top, fewest = best[node]
            scores.append(top)
            counts.append(fewest)
        self[word] = fewest
        return fewest


def vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without its control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = range(model.get_piece_size())
    return {model.id_to_piece(i): model.get_score(i) for i in known if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


_tries: dict[str, Trie] = {}


def count_tokens(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``n_tokens`` of every row.

    Words are what ASCII white space separates; null and empty texts have none.
    ``model`` is a SentencePiece model file that executors can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _tries:
            _tries[model] = Trie(vocabulary(model))
        trie = _tries[model]
        for batch in blocks(batches, "text"):
            found = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            tokens = [sum([trie[w] for w in words]) for words in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(len, found), pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, n_tokens long")
