"""Test lattice tokenization against the SentencePiece library, including encode/decode round trips."""

from itertools import accumulate
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from strongroom.llm import PieceModel, decode_pieces, encode_pieces, jobs
from strongroom.llm.lattice_nodes import lattice_nodes
from strongroom.llm.tasks import prepare_executors
from strongroom.llm.vocabularies import vocabulary_path
from tests.llm.support import DOCS_SCHEMA, collect_by_id, generate_text
from tests.support import to_multiset


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(jobs.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


def build_edge_case_texts(model):
    """Build texts with competing merges (concatenated pieces), tied merges (repeats) and out-of-vocabulary characters."""
    rng, pieces = Random(1), list(model.ids)
    concatenated = [
        "".join(piece.strip() for piece in rng.choices(pieces[:top_n], k=5))
        for top_n in [300, 3000, 32000] * 400
    ]
    repeated = [
        f"x{pattern * count}y"
        for pattern in (" ", "a", "-", "=", "ab", "th", ". ", "\r", "*")
        for count in range(1, 40)
    ]
    mixed = ["".join(rng.choices("aaeinst  .-=_*/\\", k=30)) for _ in range(500)]
    return [
        *concatenated,
        *repeated,
        *mixed,
        "",
        " ",
        " a",
        "a\nb\t",
        "<s> <0x41>",
        "😀 ﬁ \x00 𝔘 日本語の文章",
        "12345",
    ]


def with_token_ids(frame, model, broadcast_words=1000):
    docs_df = frame(
        "text string, copy string",
        *[(text, text) for text in build_edge_case_texts(model)],
    ).repartition(2)
    return encode_pieces(docs_df, model, broadcast_words).withColumnRenamed(
        "copy", "text"
    )


@pytest.mark.parametrize("broadcast_words", [1_000_000, 40, 0])
def test_bpe_ids_match_sentencepiece(frame, path, model, broadcast_words):
    encoded_df = with_token_ids(frame, model, broadcast_words).withColumn(
        "back", decode_pieces(col("ids"), model)
    )
    ref_tokenizer = SentencePieceProcessor(model_file=str(path))
    assert [
        row.text
        for row in encoded_df.collect()
        if row.ids != ref_tokenizer.encode(row.text) or row.back != row.text
    ] == []


def test_lattice_nodes_are_pruned_but_include_all_token_boundaries(spark, frame, model):
    prepare_executors(spark)
    ref_tokenizer = SentencePieceProcessor(model_proto=model.for_fragments)
    words_df = frame(
        "word string",
        *[(text,) for text in build_edge_case_texts(model) if text and text.isascii()],
    )
    rows = words_df.select("word", lattice_nodes(col("word"), model)).collect()
    for word, nodes in rows:
        boundaries = accumulate(
            (len(model.surfaces[token_id]) for token_id in ref_tokenizer.encode(word)),
            initial=0,
        )
        assert set(boundaries) <= set(nodes)
    assert sum(len(nodes) for _, nodes in rows) < sum(len(word) for word, _ in rows)


def test_unigram_path_scores_match_sentencepiece(frame, path, tmp_path):
    # Build a synthetic unigram model from the same pieces with random scores.
    proto = schema.ModelProto.FromString(path.read_bytes())
    rng = Random(2)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.randrange(2000, 14000) / 1024
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    model = PieceModel.load(tmp_path / "unigram.model")
    ref_tokenizer = SentencePieceProcessor(model_proto=proto.SerializeToString())
    for row in with_token_ids(frame, model).collect():
        assert sum(ref_tokenizer.get_score(row.ids)) == sum(
            ref_tokenizer.get_score(ref_tokenizer.encode(row.text))
        )
        assert ref_tokenizer.decode(row.ids) == row.text


def test_encoding_preserves_edge_case_rows(frame, path, model):
    rows = [
        (1, None),
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
        (2, "other"),
        (3, "x▁y"),
    ]
    many_frequent_words = generate_text(1, 50_000, " ".join(ascii_lowercase)) * 20
    rows += [
        (4, many_frequent_words),
        (5, f"before {'ab' * 200_000} after {'é' * 127} {'é' * 128}"),
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, ids string, word string",
        *[(*row, "old", "kept") for row in rows],
    )
    ref_tokenizer = SentencePieceProcessor(model_file=str(path))
    expected_rows = [
        (doc_id, text and ref_tokenizer.encode(text), "kept") for doc_id, text in rows
    ]
    assert to_multiset(encode_pieces(docs_df, model)) == to_multiset(expected_rows)
    assert encode_pieces(frame(DOCS_SCHEMA), model).collect() == []


def test_decoding_skips_control_and_unknown_ids(frame, model):
    encoded_df = frame(
        "ids array<int>",
        ([1, 22557, None, 99_999, -1, 1526, 2],),
        ([3 + 0xFF],),
        ([],),
        (None,),
    )
    decoded_df = encoded_df.select(decode_pieces(col("ids"), model))
    assert to_multiset(decoded_df) == to_multiset(
        [("Hello world",), ("\ufffd",), ("",), (None,)]
    )


def test_rows_can_be_filtered_on_decoded_text(frame, model):
    encoded_df = frame(
        "doc_id long, ids array<int>", (1, [22557]), (2, [22557, 1526]), (3, None)
    )
    assert to_multiset(
        encoded_df.where(decode_pieces(col("ids"), model) == "Hello").select("doc_id")
    ) == to_multiset([(1,)])


def test_load_rejects_lossy_model(path, tmp_path):
    proto = schema.ModelProto.FromString(path.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError):
        PieceModel.load(tmp_path / "lossy.model")


def test_job_matches_sentencepiece_on_sample_data(spark, sample_dir, path):
    data_dir = str(sample_dir / "sf0.001")
    ref_tokenizer = SentencePieceProcessor(model_file=str(path))
    encoded_by_id = collect_by_id(jobs.piece_encodings(spark, data_dir))
    for doc in jobs.read_table(spark, data_dir, "documents").collect():
        ids = ref_tokenizer.encode(doc.text)
        assert tuple(encoded_by_id[doc.doc_id]) == (doc.doc_id, len(ids), ids, True)
