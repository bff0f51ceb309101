"""Declared schemas of the input tables and of the main outputs.

Inputs are conformed to these schemas when read, so every operator sees the
same column names and types whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

FIELDS4 = T.StructType(
    [
        T.StructField("governing_law", T.StringType()),
        T.StructField("party_1_name", T.StringType()),
        T.StructField("party_2_name", T.StringType()),
        T.StructField("contract_type", T.StringType()),
    ]
)

FIELDS3 = T.StructType(
    [
        T.StructField("governing_law", T.StringType()),
        T.StructField("party_1_name", T.StringType()),
        T.StructField("party_2_name", T.StringType()),
    ]
)

CONTRACT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Spark's binaryFile source gives exactly these columns.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CONTRACT_ELEMENTS = T.StructType(
    [
        T.StructField("element_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("element_idx", T.IntegerType()),
        T.StructField("page_id", T.IntegerType()),
        T.StructField("element_type", T.StringType()),
        T.StructField("content_text", T.StringType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("extracted_fields", FIELDS4),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

CONTRACT_CATALOG = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("extracted_fields", FIELDS3),
        T.StructField("total_elements", T.LongType()),
        T.StructField("avg_confidence", T.DoubleType()),
    ]
)

INDEX_CHUNKS = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("chunk_text", T.StringType()),
        T.StructField("document_name", T.StringType()),
        T.StructField("page_id", T.IntegerType()),
        T.StructField("element_type", T.StringType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("indexed_at", T.TimestampType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("num_results", T.IntegerType()),
    ]
)

SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("responded_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

QUALITY_RULES = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("predicate", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("target_table", T.StringType()),
    ]
)

CLAUSE_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("element_id", T.LongType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

INPUT_TABLES = {
    "contract_files": CONTRACT_FILES,
    "contract_elements": CONTRACT_ELEMENTS,
    "contract_catalog": CONTRACT_CATALOG,
    "index_chunks": INDEX_CHUNKS,
    "questions": QUESTIONS,
    "search_responses": SEARCH_RESPONSES,
    "quality_rules": QUALITY_RULES,
    "clause_reviews": CLAUSE_REVIEWS,
    "embeddings": EMBEDDINGS,
}

CLEAN_COLUMNS = [
    "element_id",
    "path",
    "document_name",
    "element_type",
    "content_text",
    "confidence_score",
    "governing_law",
    "party_1_name",
    "party_2_name",
    "contract_type",
]

GROUP_KEYS = ["document_name", "governing_law", "party_1_name", "party_2_name", "contract_type"]

CHUNK_COLUMNS = ["chunk_id", "chunk_text", "document_name", "page_id", "element_type", "confidence_score"]
