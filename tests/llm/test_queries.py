"""Test the corpus queries on sample and empty tables."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.test_pii import REFERENCE_FORMATS, plain_spans, token_spans
from tests.llm.test_suffix_dedup import brute_force_dedup
from wardledger.llm import queries
from wardledger.llm.plain_sql import EMBEDDING_DEDUP_SQL, MINHASH_DEDUP_SQL
from wardledger.llm.tokens import read_tokenizer

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
COLUMNS = {
    queries.quality_scores: "doc_id:bigint,score:double,text_score:double,page_score:double,kept:boolean",
    queries.main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.minhash_dedup: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.embedding_dedup: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.sentence_dedup: "doc_id:bigint,text:string,n_sentences:bigint,n_removed:bigint",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean,n_items:bigint,"
    "min_distance:int,items:string",
    queries.suffix_dedup: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}


def column_by_id(folder, table, column):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def collect_by_id(df):
    return {row[0]: row[1:] for row in collect_rows(df)}


@pytest.fixture(scope="module")
def texts(small_dir):
    return column_by_id(small_dir, "documents", "text")


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, small_dir):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_tables_return_no_rows_with_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert (
        result_df.schema.simpleString() == f"struct<{COLUMNS[query]}>"
        and not result_df.collect()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.minhash_dedup, MINHASH_DEDUP_SQL),
        (queries.embedding_dedup, EMBEDDING_DEDUP_SQL),
    ],
    ids=["texts", "vectors"],
)
def test_near_duplicates_match_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


def test_main_texts_extracts_article_content(spark, medium_dir):
    expected = {}
    for page_id, markup in column_by_id(medium_dir, "pages", "html").items():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = text, len(text)
    assert collect_by_id(queries.main_texts(spark, medium_dir).drop("url")) == expected


def test_personal_data_digests(spark, medium_dir):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    texts = column_by_id(medium_dir, "documents", "text")
    expected = {}
    for doc_id, text in texts.items():
        base_spans = serialize_spans(plain_spans(text))
        all_spans = serialize_spans(plain_spans(text) + token_spans(text))
        expected[doc_id] = (
            *map(base_spans.count, REFERENCE_FORMATS),
            hashlib.sha256(base_spans.encode()).hexdigest(),
            all_spans,
        )
    assert any(map(token_spans, texts.values()))
    assert collect_by_id(queries.personal_data(spark, medium_dir)) == expected


def test_suffix_dedup_digests(spark, small_dir, texts):
    expected = brute_force_dedup(
        {doc_id: text.encode() for doc_id, text in texts.items()}, 50
    )
    assert collect_by_id(queries.suffix_dedup(spark, small_dir)) == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in expected.items()
    }


def test_packed_piece_checksums(spark, small_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    token_ids_by_doc = {
        i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for i, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )


def test_benchmark_leaks_flags_documents_containing_benchmark_items(spark, medium_dir):
    items, texts = (
        {
            i: " ".join(re.findall(r"\w+", text.lower()))
            for i, text in column_by_id(medium_dir, name, "text").items()
        }
        for name in ("benchmark", "documents")
    )
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    assert (
        expected_ids
        and set(
            collect_by_id(
                queries.benchmark_leaks(spark, medium_dir).filter("contaminated")
            )
        )
        == expected_ids
    )
