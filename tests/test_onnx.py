"""The pluggable model path: an ONNX encoder and a tokenizer file, both made up for the test.

The model is a single Gather node (an embedding lookup), written directly as
protobuf bytes so that no model-building package is needed.
"""

import numpy as np
import pytest

from vectorlens.functions import embedding as emb

ort = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(num: int, wire: int, payload: bytes) -> bytes:
    return _varint((num << 3) | wire) + payload


def _int(num: int, v: int) -> bytes:
    return _field(num, 0, _varint(v))


def _bytes(num: int, b: bytes) -> bytes:
    return _field(num, 2, _varint(len(b)) + b)


def _str(num: int, s: str) -> bytes:
    return _bytes(num, s.encode())


def _value_info(name: str, elem_type: int, dims: list) -> bytes:
    shape = b"".join(_bytes(1, _str(2, d) if isinstance(d, str) else _int(1, d)) for d in dims)
    tensor_type = _int(1, elem_type) + _bytes(2, shape)
    return _str(1, name) + _bytes(2, _bytes(1, tensor_type))


def gather_model(table: np.ndarray, pooled: bool = False) -> bytes:
    """ONNX model: output[b, l, :] = table[input_ids[b, l], :].

    The pooled one returns the mean over all positions, takes 32-bit ids and only
    batches of one text.
    """
    v, d = table.shape
    init = b"".join(_int(1, x) for x in (v, d)) + _int(2, 1) + _str(8, "table") + _bytes(9, table.astype("<f4").tobytes())
    node = _str(1, "table") + _str(1, "input_ids") + _str(2, "states") + _str(3, "lookup") + _str(4, "Gather")
    nodes, out = _bytes(1, node), _value_info("states", 1, ["batch", "seq", d])
    if pooled:
        axes = _str(1, "axes") + _int(8, 1) + _int(20, 7)
        keep = _str(1, "keepdims") + _int(3, 0) + _int(20, 2)
        mean = _str(1, "states") + _str(2, "output_vector") + _str(3, "mean") + _str(4, "ReduceMean") + _bytes(5, axes) + _bytes(5, keep)
        nodes, out = nodes + _bytes(1, mean), _value_info("output_vector", 1, [1, d])
    graph = (
        nodes
        + _str(2, "lookup_graph")
        + _bytes(5, init)
        + _bytes(11, _value_info("input_ids", 6 if pooled else 7, [1 if pooled else "batch", "seq"]))
        + _bytes(12, out)
    )
    opset = _str(1, "") + _int(2, 17)
    return _int(1, 8) + _bytes(7, graph) + _bytes(8, opset)


def _tokenizer_file(path: str) -> dict:
    from tokenizers import Tokenizer
    from tokenizers.models import WordPiece
    from tokenizers.pre_tokenizers import Whitespace
    from tokenizers.processors import TemplateProcessing

    vocab = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "pump": 4, "failed": 5, "in": 6, "ring": 7, "coolant": 8}
    tok = Tokenizer(WordPiece(vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    tok.post_processor = TemplateProcessing(single="[CLS] $A [SEP]", special_tokens=[("[CLS]", 2), ("[SEP]", 3)])
    tok.save(path)
    return vocab


def test_gather_model_runs_as_encoder(spark, scratch_dir):
    table = np.random.default_rng(1).standard_normal((10, 6)).astype(np.float32)
    path = f"{scratch_dir}/lookup.onnx"
    with open(path, "wb") as f:
        f.write(gather_model(table))
    ids = [2, 8, 4, 5, 3] + [0] * 3
    mask = [1] * 5 + [0] * 3
    df = spark.createDataFrame([(1, ids, mask, [0] * 8)], "ticket_id long, input_ids array<long>, attention_mask array<long>, token_type_ids array<long>")
    states = emb.encode_tokens(df, emb.OnnxEncoder(path)).collect()[0]["token_embeddings"]
    assert np.allclose(np.array(states), table[ids], atol=1e-6)


def test_onnx_embedder_pools_real_tokens(spark, scratch_dir):
    table = np.random.default_rng(2).standard_normal((9, 6)).astype(np.float32)
    model = f"{scratch_dir}/lookup.onnx"
    with open(model, "wb") as f:
        f.write(gather_model(table))
    tok = f"{scratch_dir}/tokenizer.json"
    _tokenizer_file(tok)
    # Made-up ticket text for the test.
    df = spark.createDataFrame([(1, "coolant pump failed"), (2, None)], "id long, text string")
    got = {r["id"]: r["embedding"] for r in emb.embed_text(df, "text", emb.OnnxEmbedder(model, tok, max_length=8, dim=6)).collect()}
    exp = table[[2, 8, 4, 5, 3]].astype(np.float64).mean(axis=0)
    exp /= np.linalg.norm(exp)
    assert np.allclose(got[1], exp, atol=1e-6)
    assert got[2] is None


def test_onnx_embedder_takes_the_vector_of_a_model_that_pools(spark, scratch_dir):
    table = np.random.default_rng(3).standard_normal((9, 6)).astype(np.float32)
    model, tok = f"{scratch_dir}/pooled.onnx", f"{scratch_dir}/tokenizer.json"
    with open(model, "wb") as f:
        f.write(gather_model(table, pooled=True))
    _tokenizer_file(tok)
    # Made-up ticket text for the test.
    df = spark.createDataFrame([(1, "coolant pump failed"), (2, None), (3, "pump")], "id long, text string").coalesce(1)
    got = {r["id"]: r["embedding"] for r in emb.embed_text(df, "text", emb.OnnxEmbedder(model, tok, max_length=8, dim=6)).collect()}
    for row, ids in ((1, [2, 8, 4, 5, 3, 0, 0, 0]), (3, [2, 4, 3, 0, 0, 0, 0, 0])):
        exp = table[ids].astype(np.float64).mean(axis=0)
        assert np.allclose(got[row], exp / np.linalg.norm(exp), atol=1e-5)
    assert got[2] is None
