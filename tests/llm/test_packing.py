"""Test packing with an exact round trip through the tokenizer library, and retrieval against a reference BM25."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationflow.llm import bm25, checksums, packing, plans, tokens
from stationflow.llm.tokens import ByteLevelEncoder, Chunks, default_tokenizer_path
from tests.llm.support import (
    assert_handles_extra_columns_and_empty_input,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, group_by_key

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u3000aZé'1.漢",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "\U0001f6b2",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder():
    return ByteLevelEncoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


@pytest.fixture
def tokenized(monkeypatch):
    """Record the chunks passed to ``_encode_plain`` on any encoder instance."""
    recorded_chunks = []
    original_encode = ByteLevelEncoder._encode_plain

    def spy_encode(self, chunks):
        recorded_chunks.extend(chunks.to_pylist())
        return original_encode(self, chunks)

    monkeypatch.setattr(ByteLevelEncoder, "_encode_plain", spy_encode)
    return recorded_chunks


def _sequence_lengths(pieces):
    """Return sorted sequence lengths, asserting that each sequence's pieces are contiguous from offset 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_tokenization_matches_full_text_tokenization(encoder, ids_of, texts):
    encoded = encoder.encode(Chunks(pa.array(texts))).to_pylist()
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=70), max_size=20))
def test_array_crc32_matches_zlib(values):
    for inputs in (
        values,
        values + [bytes(range(200, 200 + length)) for length in range(50)],
    ):
        assert checksums.crc32(pa.array([b"sliced off", *inputs])[1:]).tolist() == list(
            map(zlib.crc32, inputs)
        )


def test_checksum_collisions_do_not_affect_token_ids(encoder, ids_of):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    for text in ["plumless", "buckeroo"] * 2:
        (ids,) = encoder.encode(Chunks(pa.array([text]))).to_pylist()
        assert np.frombuffer(ids, encoder.id_type).tolist() == ids_of(text)


def test_full_cache_evicts_entries_for_new_words(ids_of, tokenized, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_CHUNKS", 100)
    encoder = ByteLevelEncoder(
        Path(default_tokenizer_path()).read_text(encoding="utf-8")
    )
    new_text = " ".join(f"later{i}" for i in range(40))
    for text in [
        generate_text(0, 300),
        generate_text(0, 300),
        generate_text(1, 80),
        new_text,
        new_text,
    ]:
        tokenized.clear()
        (ids,) = encoder.encode(Chunks(pa.array([text]))).to_pylist()
        assert np.frombuffer(ids, encoder.id_type).tolist() == ids_of(text)
    assert not tokenized


def test_worker_reuses_token_cache_across_tasks(tokenized):
    tokenizer = SimpleNamespace(
        value={"definition": Path(default_tokenizer_path()).read_text(encoding="utf-8")}
    )
    statistics = SimpleNamespace(value=(2, 5, np.ones(bm25.NUM_TERMS, np.int64)))
    for text in ["one two", "one two three"]:
        batch = pa.record_batch({"doc_id": [1], "lot": [1], "text": [text]})
        list(packing._analyse(iter([batch]), tokenizer, statistics))
    assert tokenized == [b"one", b" two", b" three"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(
            Path(default_tokenizer_path())
            .with_name("word_bpe_49k.json")
            .read_text(encoding="utf-8")
        )


def test_packs_each_token_once_with_at_most_one_partial_sequence(
    spark, small_dir, ids_of
):
    pieces = plans.packed_sequences(spark, small_dir).collect()
    assert set(_sequence_lengths(pieces)[1:]) == {2048}
    pieces_by_doc = group_by_key(
        (piece.doc_id, piece) for piece in sorted(pieces, key=lambda piece: piece.start)
    )
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        ids, start = np.array(ids_of(text), "<u4"), 0
        for piece in pieces_by_doc.pop(doc_id):
            assert (piece.start, piece.doc_tokens) == (start, len(ids))
            assert piece.ids_crc32 == zlib.crc32(
                ids[start : (start := start + piece.length)]
            )
        assert start == len(ids)
    assert not pieces_by_doc


def test_packs_edge_case_rows_across_shards_and_tasks(spark, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "MIN_WORDS_PER_TASK", 10)
    rows = make_edge_case_rows() + [(i, generate_text(i % 7, i)) for i in range(80)]

    def pack(num_partitions):
        return packing.pack_documents(
            documents(spark, rows).repartition(num_partitions),
            window=64,
            shard_tokens=500,
        )

    pieces = pack(3).collect()
    lengths = _sequence_lengths(pieces)
    assert lengths[-1] == 64 and sum(length < 64 for length in lengths) <= 8
    packed_tokens = [
        (p.doc_id, *pair)
        for p in pieces
        for pair in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    ]
    assert Counter(packed_tokens) == Counter(
        (doc_id, *pair) for doc_id, text in rows for pair in enumerate(ids_of(text))
    )
    assert_same_rows(pack(5).collect(), pieces)


def test_sequences_are_assembled_in_order(spark, ids_of):
    pieces = packing.pack_documents(
        documents(spark, [(1, "one two"), (2, None), (3, "three")])
    )
    (sequence,) = packing.assemble_sequences(pieces).collect()
    expected = [
        ids_of({1: "one two", 2: "", 3: "three"}[doc_id]) for doc_id in sequence.doc_ids
    ]
    assert [
        ids.tolist()
        for ids in np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    ] == expected


def test_packs_same_topic_documents_into_same_sequence(spark):
    rng = random.Random(6)
    topic_texts = [
        " ".join(f"t{n % 12}w{rng.randrange(15)}" for _ in range(10))
        for n in range(600)
    ]
    rows = [
        (n, f"{generate_text(n, 20, 30)} {words}")
        for n, words in enumerate(topic_texts)
    ]
    pieces = packing.pack_documents(documents(spark, rows), window=512).collect()
    topics_by_sequence = group_by_key(
        (piece.sequence_id, piece.doc_id % 12) for piece in pieces
    )
    assert (
        sum(len(set(topics)) == 1 for topics in topics_by_sequence.values())
        >= len(topics_by_sequence) - 12
    )


def test_only_skewed_topics_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "MIN_WORDS_PER_TASK", 10)
    texts = [generate_text(n % 1_000, 12, vocabulary=400) for n in range(4_000)] + [
        "crowded topic"
    ] * 4_000
    pieces = packing.pack_documents(
        documents(spark, list(enumerate(texts))), with_ids=False
    ).collect()
    tasks_by_text = group_by_key(
        (texts[piece.doc_id], piece.sequence_id >> 32) for piece in pieces
    )
    assert [
        text for text, task_ids in tasks_by_text.items() if len(set(task_ids)) > 1
    ] == ["crowded topic"]


def test_shards_split_at_topic_boundaries_unless_topic_exceeds_shard_size():
    topics = [1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 4]
    rows = [
        {
            "topic": topic,
            "doc_id": topic,
            "id_bytes": 2,
            "ids": bytes(2),
            "postings": b"",
        }
        for topic in topics
    ]
    shards = packing._shards([pa.RecordBatch.from_pylist(rows)], shard_tokens=4)
    assert [[document.doc_id for document in shard] for shard in shards] == [
        [1, 1],
        [2, 2, 2],
        [3, 3, 3, 3],
        [3, 4],
    ]


def test_shard_scores_match_reference_bm25_with_global_statistics(spark):
    texts = [generate_text(i, 5 + i, vocabulary=40).split() for i in range(30)]
    statistics = bm25.corpus_statistics(
        documents(spark, [(0, " ".join(words)) for words in texts]).repartition(4)
    )
    chunks = Chunks(pa.array([" ".join(words).title() + "." for words in texts[:10]]))
    counts = bm25.count_terms(chunks)
    postings = bm25.encode_postings(
        counts.term,
        statistics.saturated(counts.count, np.diff(chunks.bounds)[counts.row]),
    )
    index = bm25.ShardIndex(
        [postings[counts.row == row] for row in range(10)], statistics.idf()
    )

    def reference_bm25(term, words):
        doc_freq = sum(term in doc_words for doc_words in texts)
        term_freq = words.count(term)
        norm = 1.2 * (0.25 + 0.75 * len(words) * 30 / sum(map(len, texts)))
        return (
            math.log(1 + (30 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + norm)
        )

    expected = [
        sum(reference_bm25(term, words) for term in set(texts[9]))
        for words in texts[:9]
    ]
    assert index.scores(9)[:9] == pytest.approx(expected, rel=0.02)


def test_relevance_includes_all_terms_of_long_seed_document(spark):
    rows = [(i, generate_text(i, 150, vocabulary=2_000)) for i in range(60)]
    doc_terms = [
        [zlib.crc32(word.encode()) % bm25.NUM_TERMS for word in text.split()]
        for _, text in rows
    ]
    docs = documents(spark, rows)
    seed, *neighbours = sorted(
        packing.pack_documents(docs, window=100_000).collect(),
        key=lambda piece: piece.offset,
    )
    doc_freq = Counter(term for terms in doc_terms for term in set(terms))

    def reference_bm25(term, term_freq):
        return (
            math.log(1 + (60 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + 1.2)
        )

    query = set(doc_terms[seed.doc_id])
    expected = [
        sum(reference_bm25(term, doc_terms[piece.doc_id].count(term)) for term in query)
        for piece in neighbours
    ]
    assert len(neighbours) == 59 and [
        piece.relevance for piece in neighbours
    ] == pytest.approx(expected, rel=0.01)


def test_corpus_statistics_are_exact_for_many_short_texts(spark):
    texts = spark.range(70_000, numPartitions=2).selectExpr(
        "concat('All, all w', id % 200, ' x', id) AS text"
    )
    expected = np.zeros(bm25.NUM_TERMS, np.int64)
    for i in range(70_000):
        for term in {
            zlib.crc32(word.encode()) % bm25.NUM_TERMS
            for word in ("all", f"w{i % 200}", f"x{i}")
        }:
            expected[term] += 1
    statistics = bm25.corpus_statistics(texts)
    assert statistics[:2] == (70_000, 280_000) and np.array_equal(
        statistics.frequency, expected
    )


def test_retrieval_prunes_packed_documents_and_selects_best_remaining_match(
    monkeypatch,
):
    counts = bm25.count_terms(
        Chunks(
            pa.array(
                [
                    f"{generate_text(n, 20, 30)} {generate_text(-n, 40)}"
                    for n in range(600)
                ]
            )
        )
    )
    postings = bm25.encode_postings(counts.term, counts.count / (counts.count + 1.2))
    idf = np.random.default_rng(0).uniform(1, 9, bm25.NUM_TERMS).astype(np.float32)
    index = bm25.ShardIndex([postings[counts.row == row] for row in range(600)], idf)
    recorded_scores, score_fn = [], index.scores
    monkeypatch.setattr(
        index,
        "scores",
        lambda seed: recorded_scores.append(score_fn(seed)) or recorded_scores[-1],
    )
    order = list(packing._retrieval_order(index, [64] * 600, filled=1, window=64))

    terms, term_indices = np.unique(counts.term, return_inverse=True)
    weights = np.zeros((600, len(terms)))
    weights[counts.row, term_indices] = idf[counts.term] * (postings & 255) * 2.2 / 255
    expected_scores = (weights > 0) @ weights.T
    for (seed, _), (neighbour, relevance) in zip(order, order[1:]):
        expected_scores[:, seed] = -1
        assert [
            expected_scores[seed, neighbour],
            expected_scores[seed].max(),
        ] == pytest.approx([relevance] * 2)
    assert sorted(doc_index for doc_index, _ in order) == list(range(600))
    assert sum(map(len, recorded_scores)) < 0.7 * 600 * 600


def test_handles_edge_case_tables_and_empty_texts(spark):
    assert_handles_extra_columns_and_empty_input(
        spark, packing.pack_documents, keeps_columns=False
    )
    result = packing.pack_documents(documents(spark, [(1, None), (2, "")])).select(
        "length", "offset"
    )
    assert_same_rows(result, [(1, 0), (1, 1)])
