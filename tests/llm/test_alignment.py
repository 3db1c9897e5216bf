"""Test tokenizer alignment against a per-document Python reference, using synthetic texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from kilowatch.llm import alignment, queries
from kilowatch.llm.tokenizer_pair import BYTE_LEVEL_FILE, PIECE_FILE, TokenizerPair
from kilowatch.llm.transducers import parse_ranks
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def pair(spark) -> TokenizerPair:
    return TokenizerPair.load(spark)


def expected_measures(rows: list[tuple]) -> list[tuple]:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{BYTE_LEVEL_FILE}")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{PIECE_FILE}"
    )
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as ranks_file:
        vocab_a = {
            rank: token for token, rank in parse_ranks(ranks_file.read()).items()
        }

    def get_piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if piece.startswith("<0x")
            else piece.replace("\u2581", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list, list]]:
        if not text:
            return []
        ids = tokenizer_a.encode(
            " " + text, add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        tokens = [vocab_a[token_id] for token_id in ids[0]], [
            get_piece_bytes(token_id) for token_id in ids[1]
        ]
        if any(b"".join(seq) != f" {text}".encode() for seq in tokens):
            return []
        ends = [
            {
                end: count
                for count, end in enumerate(accumulate(map(len, seq), initial=0))
            }
            for seq in tokens
        ]
        boundaries = sorted(ends[0].keys() & ends[1].keys())
        return [
            tuple(seq[index[start] : index[end]] for seq, index in zip(ids, ends))
            for start, end in zip(boundaries, boundaries[1:])
        ]

    doc_groups = [align_text(text) for _, text in rows]
    counts = Counter((a[-1], b[-1]) for groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            ";".join(
                "|".join(",".join(map(str, seq)) for seq in group) for group in groups
            ),
        )
        for (doc_id, _), groups in zip(rows, doc_groups)
    ]


def make_alignment_rows() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        "a",
        "it's",
        " ",
        "  ",
        "\n",
        "\t",
        "é",
        "\u00a0",
        "日本",
        "🙂",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
        "12345",
        ".",
        "\x00",
        "\ufffd",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(200)]
    texts += [
        "".join(rng.choices(fragments, k=40_000)),
        "a\u2581b",
        " ",
        "  leading and trailing  ",
    ] + [generate_text(rng, 30)] * 150
    return list(enumerate(texts)) + make_edge_case_rows(rng)


@pytest.mark.parametrize("session", ["spark", "hostile_spark"])
def test_measures_match_reference_on_edge_cases_and_duplicates(request, session, pair):
    rows = make_alignment_rows()
    docs = documents(request.getfixturevalue(session), rows).withColumns(
        {"text_key": F.lit(1), "copies": F.lit(2), "count": F.lit(3)}
    )
    aligned = alignment.align_tokenizers(docs, pair)
    assert_same_rows(aligned.by_document(aligned.measures()), expected_measures(rows))
    assert aligned.texts.count() == len({text or "" for _, text in rows})


def test_best_pair_counts_duplicates_and_keeps_ties(spark, pair):
    def get_best_matches(texts: list[str]) -> set[bytes]:
        pairs = (
            alignment.align_tokenizers(documents(spark, list(enumerate(texts))), pair)
            .pairs.filter("best")
            .collect()
        )
        vocab_a, vocab_b = pair.token_bytes
        return {
            vocab_a[row.id_a].as_py()
            for row in pairs
            if vocab_b[row.id_b].as_py() == b"7"
        }

    assert get_best_matches(["17", "27"]) == {b" 17", b" 27"}
    assert get_best_matches(["17", "27", "27"]) == {b" 27"}


def test_groups_decode_to_same_bytes_in_both_tokenizers(spark, pair):
    text = "Unbelievably, 2024 ñandúes 🙂"
    [row] = (
        alignment.align_tokenizers(documents(spark, [(1, text), (2, text)]), pair)
        .groups()
        .collect()
    )
    vocab_a, vocab_b = (vocabulary.to_pylist() for vocabulary in pair.token_bytes)
    decoded = [
        b"".join(vocab_a[token_id] for token_id in group.ids_a) for group in row.groups
    ]
    assert decoded == [
        b"".join(vocab_b[token_id] for token_id in group.ids_b) for group in row.groups
    ]
    assert row.copies == 2 and b"".join(decoded) == f" {text}".encode()


def test_links_match_shared_byte_boundaries(spark, pair):
    rows = [(i, text) for i, (_, text) in enumerate(make_alignment_rows())]
    aligned = alignment.align_tokenizers(documents(spark, rows), pair)
    vocabularies = [vocabulary.to_pylist() for vocabulary in pair.token_bytes]
    actual = sorted(aligned.by_document(aligned.sequences(pair)).collect())
    assert [(doc_id, *map(len, arrays)) for doc_id, *arrays in actual] == [
        measures[:4] for measures in expected_measures(rows)
    ]
    for doc_id, *sequences, links in actual:
        tokens = [
            [vocabulary[token_id] for token_id in seq]
            for seq, vocabulary in zip(sequences, vocabularies)
        ]
        assert (
            not links
            or b"".join(tokens[0])
            == b"".join(tokens[1])
            == f" {rows[doc_id][1]}".encode()
        )
        ends_a, ends_b = (
            {end: i for i, end in enumerate(accumulate(map(len, seq)))}
            for seq in tokens
        )
        assert list(map(tuple, links)) == [
            (ends_a[end], ends_b[end], end - 1)
            for end in sorted(ends_a.keys() & ends_b.keys())
        ]


def test_partners_returns_one_match_per_token_with_link_share(spark, pair):
    aligned = alignment.align_tokenizers(
        documents(spark, list(enumerate(["27", "17", "27", "17", "37", None]))), pair
    )
    vocab_a, vocab_b = pair.token_bytes
    [match] = [
        row for row in aligned.partners().collect() if vocab_b[row.id_b].as_py() == b"7"
    ]
    assert (vocab_a[match.id_a].as_py(), match.links, match.share) == (b" 17", 5, 0.4)


def test_invalid_utf8_and_empty_input_produce_no_tokens(spark, pair):
    invalid_df = spark.createDataFrame(
        [(1, b"caf\xe9")], "doc_id long, text binary"
    ).withColumn("text", F.col("text").cast("string"))
    for docs, expected in [
        (invalid_df, [(1, 0, 0, 0, 0, 0, 0, "")]),
        (invalid_df.limit(0), []),
    ]:
        aligned = alignment.align_tokenizers(docs, pair)
        assert_same_rows(aligned.by_document(aligned.measures()), expected)


def test_query_matches_reference(spark, sample_dir):
    rows = [
        tuple(row)
        for row in queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    expected = [
        (*measures, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *measures, groups in expected_measures(rows)
    ]
    assert_same_rows(queries.tokenizer_alignment(spark, sample_dir), expected)
