"""Text to vectors: tokenization, encoding, mean pooling and the embedders.

Two embedders are offered:

* :class:`HashingEmbedder` needs no model weights.  Spark splits the text into
  words and hashes each word JVM-side; an Arrow-batched pandas UDF only scatters
  the signed hashes into a ``dim``-long vector and normalizes it (signed feature
  hashing).  It measures word overlap, not meaning, and reads the whole text.
* :class:`OnnxEmbedder` runs a user-supplied sentence encoder (ONNX file plus a
  ``tokenizers`` JSON file on a path every executor can read).  Each Python
  worker loads the model once and embeds texts in small slices: tokenize, encode,
  mean-pool over the attention mask unless the model pools by itself, normalize.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlens.functions.vectors import DEFAULT_DIM, to_vector

# Token ids of the BERT-style vocabulary the encoder inputs follow:
# padding, unknown word, start of text, end of text.
PAD_ID, UNK_ID, CLS_ID, SEP_ID = 0, 100, 101, 102
# Size of that vocabulary and the first id used for ordinary words.
VOCAB_SIZE, FIRST_WORD_ID = 30522, 1000
MAX_LENGTH = 128
# Texts encoded at once; the token states of more would fill a worker's memory.
ENCODE_ROWS = 64
# Texts whose word hashes are added up at once.
HASHED_ROWS = 1024

WORD_SPLIT = r"[^\p{L}\p{N}]+"


def words(text) -> Column:
    """Lower-cased words (runs of letters or digits) of a text column."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(t), WORD_SPLIT), lambda w: w != "")


# -- hashing embedder ---------------------------------------------------------------------


def _signed_bincount(hashes: pd.Series, dim: int) -> pd.Series:
    """Scatter each row's signed word hashes into a unit vector, one batch at a time."""
    present = np.array([h is not None for h in hashes], dtype=bool)
    lists = [np.asarray(h, dtype=np.int64) for h in hashes if h is not None]
    mat = np.zeros((len(lists), dim), dtype=np.float64)
    if lists:
        lengths = np.array([len(h) for h in lists])
        flat = np.concatenate(lists) if lengths.sum() else np.zeros(0, dtype=np.int64)
        rows = np.repeat(np.arange(len(lists)), lengths)
        sign = np.where((flat >> 32) & 1, -1.0, 1.0)
        np.add.at(mat, (rows, np.mod(flat, dim)), sign)
        norms = np.linalg.norm(mat, axis=1)
        norms[norms == 0] = 1.0
        mat /= norms[:, None]
    vecs = iter(mat.astype(np.float32))
    return pd.Series([next(vecs) if p else None for p in present], dtype=object)


class HashingEmbedder:
    """Signed feature hashing of all words of a text into ``dim`` values, unit length.

    Equal texts give equal vectors; a text without words gives a zero vector and
    a NULL text gives NULL.
    """

    def __init__(self, dim: int = DEFAULT_DIM, seed: int = 42):
        self.dim = dim
        self.seed = seed

    def column(self, text) -> Column:
        dim = self.dim

        @F.pandas_udf(T.ArrayType(T.FloatType()))
        def scatter(hashes: pd.Series) -> pd.Series:
            parts = [_signed_bincount(hashes.iloc[at : at + HASHED_ROWS], dim) for at in range(0, len(hashes), HASHED_ROWS)]
            return pd.concat(parts, ignore_index=True) if parts else hashes

        t = F.col(text) if isinstance(text, str) else text
        hashes = F.transform(words(t), lambda w: F.xxhash64(w, F.lit(self.seed)))
        return F.when(t.isNull(), F.lit(None).cast("array<float>")).otherwise(scatter(hashes))


# -- tokenization ---------------------------------------------------------------------------


def hashed_token_ids(text, max_length: int = MAX_LENGTH, seed: int = 7) -> Column:
    """Word ids of a vocabulary defined by hashing, framed by start and end ids.

    The text is truncated to the encoder's ``max_length`` positions, as the
    encoder's input requires.  All in built-in Spark expressions.
    """
    ids = F.transform(
        words(text),
        lambda w: F.pmod(F.xxhash64(w, F.lit(seed)), F.lit(VOCAB_SIZE - FIRST_WORD_ID)) + F.lit(FIRST_WORD_ID),
    )
    body = F.slice(ids, 1, max_length - 2)
    return F.concat(F.array(F.lit(CLS_ID).cast("long")), body, F.array(F.lit(SEP_ID).cast("long")))


def tokenize(df: DataFrame, text: str, max_length: int = MAX_LENGTH, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``input_ids``, ``attention_mask`` and ``token_type_ids``, padded to ``max_length``.

    With ``tokenizer_path`` (a ``tokenizers`` JSON file readable by every
    executor) the real subword tokenizer runs in an Arrow-batched UDF; without it
    a hashed word vocabulary is used.  A NULL text gives an empty sequence.
    """
    if tokenizer_path is not None:
        return _tokenize_with_file(df, text, max_length, tokenizer_path)
    real = F.coalesce(hashed_token_ids(F.coalesce(F.col(text), F.lit("")), max_length), F.array())
    n = F.size(real)
    pad = F.lit(max_length) - n
    return (
        df.withColumn("input_ids", F.concat(real, F.array_repeat(F.lit(PAD_ID).cast("long"), pad)))
        .withColumn(
            "attention_mask",
            F.concat(F.array_repeat(F.lit(1).cast("long"), n), F.array_repeat(F.lit(0).cast("long"), pad)),
        )
        .withColumn("token_type_ids", F.array_repeat(F.lit(0).cast("long"), F.lit(max_length)))
    )


_TOKENIZERS: dict = {}


def _load_tokenizer(path: str, max_length: int):
    key = (path, max_length)
    if key not in _TOKENIZERS:
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(path)
        tok.enable_truncation(max_length)
        tok.enable_padding(length=max_length, pad_id=PAD_ID)
        _TOKENIZERS[key] = tok
    return _TOKENIZERS[key]


def encode_texts(texts: list, path: str, max_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tok = _load_tokenizer(path, max_length)
    enc = tok.encode_batch([t if t is not None else "" for t in texts])
    ids = np.array([e.ids for e in enc], dtype=np.int64).reshape(len(texts), max_length)
    mask = np.array([e.attention_mask for e in enc], dtype=np.int64).reshape(len(texts), max_length)
    types = np.array([e.type_ids for e in enc], dtype=np.int64).reshape(len(texts), max_length)
    return ids, mask, types


def _tokenize_with_file(df: DataFrame, text: str, max_length: int, path: str) -> DataFrame:
    out = T.StructType(
        [T.StructField(n, T.ArrayType(T.LongType())) for n in ("input_ids", "attention_mask", "token_type_ids")]
    )

    @F.pandas_udf(out)
    def tok(texts: pd.Series) -> pd.DataFrame:
        ids, mask, types = encode_texts(list(texts), path, max_length)
        return pd.DataFrame({"input_ids": list(ids), "attention_mask": list(mask), "token_type_ids": list(types)})

    return df.withColumn("_tok", tok(F.col(text))).select("*", "_tok.*").drop("_tok")


# -- encoding and pooling ----------------------------------------------------------------------


def _nested(states: np.ndarray) -> pa.Array:
    """(rows, positions, dim) float32 -> list<list<float>> Arrow array."""
    b, p, d = states.shape
    inner = pa.ListArray.from_arrays(pa.array(np.arange(0, b * p * d + 1, d, dtype=np.int32)), pa.array(states.reshape(-1)))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, b * p + 1, p, dtype=np.int32)), inner)


class LookupEncoder:
    """A weight-free token encoder: each token id maps to a fixed pseudo-random vector.

    It stands in for a transformer when no model file is available and has the
    same interface (token arrays in, one state per position out).
    """

    def __init__(self, dim: int = DEFAULT_DIM, vocab_size: int = VOCAB_SIZE, seed: int = 11):
        self.dim, self.vocab_size, self.seed = dim, vocab_size, seed
        self._table = None

    def table(self) -> np.ndarray:
        if self._table is None:
            rng = np.random.default_rng(self.seed)
            self._table = rng.standard_normal((self.vocab_size, self.dim)).astype(np.float32)
        return self._table

    def run(self, ids: np.ndarray, mask: np.ndarray, types: np.ndarray) -> np.ndarray:
        return self.table()[np.mod(ids, self.vocab_size)]


class OnnxEncoder:
    """Runs an ONNX encoder whose inputs are input_ids, attention_mask, token_type_ids.

    The model file must be readable by every executor; each Python worker opens
    one inference session and reuses it for all batches.  Input types (32-bit or
    64-bit integers) and a fixed batch size are read from the model itself.
    """

    _sessions: dict = {}

    def __init__(self, model_path: str, output: int = 0):
        self.model_path, self.output = model_path, output

    def session(self):
        if self.model_path not in OnnxEncoder._sessions:
            import onnxruntime as ort

            OnnxEncoder._sessions[self.model_path] = ort.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])
        return OnnxEncoder._sessions[self.model_path]

    def run(self, ids: np.ndarray, mask: np.ndarray, types: np.ndarray) -> np.ndarray:
        """States (rows, positions, dim), or (rows, dim) from a model that pools by itself."""
        s = self.session()
        given = {"input_ids": ids, "attention_mask": mask, "token_type_ids": types}
        inputs = [i for i in s.get_inputs() if i.name in given]
        fixed = inputs[0].shape[0]
        step = fixed if isinstance(fixed, int) else ENCODE_ROWS
        out = []
        for at in range(0, len(ids), step):
            feeds = {}
            for i in inputs:
                part = given[i.name][at : at + step]
                if isinstance(fixed, int):  # fill the last batch up with padding rows
                    part = np.pad(part, ((0, fixed - len(part)), (0, 0)))
                feeds[i.name] = part.astype(np.int32 if "int32" in i.type else np.int64)
            found = s.run(None, feeds)[self.output]
            out.append(np.asarray(found, dtype=np.float32)[: len(ids) - at])
        return np.concatenate(out)


def _int_matrix(col: pa.ChunkedArray | pa.Array) -> np.ndarray:
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    n = len(arr)
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(n, -1) if n else np.zeros((0, MAX_LENGTH), dtype=np.int64)


def encode_tokens(df: DataFrame, encoder=None, batch_rows: int = ENCODE_ROWS) -> DataFrame:
    """Add ``token_embeddings``: the encoder's state for each token position."""
    enc = encoder or LookupEncoder()
    schema = T.StructType(df.schema.fields + [T.StructField("token_embeddings", T.ArrayType(T.ArrayType(T.FloatType())))])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                b = batch.slice(start, batch_rows)
                ids = _int_matrix(b.column("input_ids"))
                mask = _int_matrix(b.column("attention_mask"))
                types = _int_matrix(b.column("token_type_ids"))
                states = enc.run(ids, mask, types)
                t = pa.Table.from_batches([b]).append_column("token_embeddings", _nested(states))
                yield from t.to_batches()

    return df.mapInArrow(run, schema)


def mean_pool_array(states: np.ndarray, mask: np.ndarray, normalize: bool = True) -> np.ndarray:
    """Masked mean over positions, in double: sum(state x mask) / max(sum(mask), 1e-9)."""
    m = mask.astype(np.float64)
    summed = np.einsum("bpd,bp->bd", states.astype(np.float64), m)
    pooled = summed / np.maximum(m.sum(axis=1), 1e-9)[:, None]
    return _unit(pooled) if normalize else pooled


def _unit(rows: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(rows.astype(np.float64), axis=1)
    n[n == 0] = 1.0
    return rows / n[:, None]


def mean_pool(df: DataFrame, states: str = "token_embeddings", mask: str = "attention_mask", out: str = "embedding", normalize: bool = True) -> DataFrame:
    """Pool token states into one vector per row, ignoring masked (padding) positions."""
    keep = [f for f in df.schema.fields if f.name not in (states, out)]
    schema = T.StructType(keep + [T.StructField(out, T.ArrayType(T.FloatType()))])

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            t = pa.Table.from_batches([batch])
            outer = t.column(states).combine_chunks()
            inner = outer.flatten()
            flat = inner.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            m = _int_matrix(t.column(mask))
            b, p = m.shape
            d = len(flat) // max(b * p, 1)
            pooled = mean_pool_array(flat.reshape(b, p, d), m, normalize).astype(np.float32)
            vec = pa.ListArray.from_arrays(pa.array(np.arange(0, b * d + 1, d, dtype=np.int32)), pa.array(pooled.reshape(-1)))
            t = t.drop_columns([states]).append_column(out, vec)
            yield from t.select([f.name for f in schema.fields]).to_batches()

    return df.mapInArrow(run, schema)


class OnnxEmbedder:
    """Sentence embedder: tokenizer file + ONNX encoder, one unit vector per text.

    Takes models that return a state per token (mean-pooled here) and models that
    return one pooled vector per text.
    """

    def __init__(self, model_path: str, tokenizer_path: str, max_length: int = MAX_LENGTH, dim: int = DEFAULT_DIM, output: int = 0):
        self.encoder = OnnxEncoder(model_path, output)
        self.tokenizer_path, self.max_length, self.dim = tokenizer_path, max_length, dim

    def column(self, text) -> Column:
        enc, path, ml = self.encoder, self.tokenizer_path, self.max_length

        @F.pandas_udf(T.ArrayType(T.FloatType()))
        def embed(texts: pd.Series) -> pd.Series:
            out = [None] * len(texts)
            present = [i for i, t in enumerate(texts) if t is not None]
            for at in range(0, len(present), ENCODE_ROWS):
                part = present[at : at + ENCODE_ROWS]
                ids, mask, types = encode_texts([texts.iloc[i] for i in part], path, ml)
                states = enc.run(ids, mask, types)
                pooled = _unit(states) if states.ndim == 2 else mean_pool_array(states, mask)
                for i, vec in zip(part, pooled.astype(np.float32)):
                    out[i] = vec
            return pd.Series(out, dtype=object)

        t = F.col(text) if isinstance(text, str) else text
        return embed(t)


def embed_text(df: DataFrame, text: str, embedder=None, out: str = "embedding", dim: int | None = None) -> DataFrame:
    """Add (or replace) ``out`` with the embedder's vector of ``text``.

    A vector that is not ``dim`` finite values (default: the embedder's own length)
    fails the job, so a table never gets vectors of another length.
    """
    e = embedder or HashingEmbedder()
    return df.withColumn(out, e.column(text)).withColumn(out, to_vector(out, dim or e.dim))
