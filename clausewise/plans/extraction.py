"""Jobs that turn the landing folder's files into clause elements.

The input is the file listing table (path, modification_time, length,
content). The files an incremental ingest would keep are selected first (the
earliest version of each path, no empty or hidden files), then decoded and
split as described in ``operators.extract``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausewise.operators import extract
from clausewise.session import work_dir
from clausewise.sources.tables import read_table, write_table

EXTRACTED_COMMENT = "Contract elements extracted from the ingested files"


def decoded_files(spark: SparkSession, tables_dir: str, decoder=None) -> DataFrame:
    """The decoded files; ``decoder(path, content) -> pages`` takes the PDF files if it is given."""
    files = extract.first_versions(read_table(spark, tables_dir, "contract_files"))
    return extract.decode_with(files, decoder) if decoder else extract.decode(files)


def decode_contract_files(spark: SparkSession, tables_dir: str, decoder=None) -> DataFrame:
    return extract.page_rows(decoded_files(spark, tables_dir, decoder))


def split_clauses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.split_clauses(decoded_files(spark, tables_dir))


def classify_clauses(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Clause types by the ordered rules, or by a fitted clause classifier when one is given."""
    clauses = extract.split_clauses(decoded_files(spark, tables_dir))
    if model is None:
        return extract.classify_clauses(clauses)
    from pyspark.sql import functions as F

    from clausewise.operators import classifier

    keyed = clauses.select(F.struct("path", "element_idx").alias("element_id"), "content_text")
    predicted = classifier.predict(model, keyed)
    return predicted.select("element_id.path", "element_id.element_idx", F.col("predicted").alias("element_type"))


def extract_contract_fields(spark: SparkSession, tables_dir: str, decoder=None, extractor=extract.document_fields) -> DataFrame:
    return extract.extract_fields(decoded_files(spark, tables_dir, decoder), extractor)


def score_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.score_confidence(extract.split_clauses(decoded_files(spark, tables_dir)))


def extract_elements_to(
    decoded: DataFrame, out: str, classifier=extract.clause_type, extractor=extract.document_fields
) -> DataFrame:
    """Write the extracted elements and the quarantine of undecodable files under ``out``."""
    write_table(extract.quarantine(decoded), "contract_files_quarantine", f"{out}/contract_files_quarantine", "bronze", "Files that could not be decoded, with the reason")
    found = extract.extract_elements(decoded, classifier, extractor)
    written = write_table(found, "contract_elements_extracted", f"{out}/contract_elements_extracted", "silver", EXTRACTED_COMMENT)
    if clash := extract.repeated_ids(written).first():
        raise ValueError(f"two elements have the id {clash['element_id']}: rename one of their files")
    return written


def extract_contract_elements(
    spark: SparkSession, tables_dir: str, decoder=None, classifier=extract.clause_type, extractor=extract.document_fields
) -> DataFrame:
    """The elements table; a PDF decoder, clause classifier and field extractor may replace the defaults."""
    decoded = decoded_files(spark, tables_dir, decoder)
    return extract_elements_to(decoded, work_dir(spark, "extract"), classifier, extractor)


def extract_all_contracts(spark: SparkSession, tables_dir: str, decoder=None) -> DataFrame:
    """The elements of all contract files, PDFs included, from their stored pages or a supplied decoder."""
    if decoder:
        return extract_contract_elements(spark, tables_dir, decoder)
    files = extract.first_versions(read_table(spark, tables_dir, "contract_files"))
    decoded = extract.decode_with_pages(files, read_table(spark, tables_dir, "pdf_pages"))
    return extract_elements_to(decoded, work_dir(spark, "extract-all"))


def extract_fields_model(spark: SparkSession, tables_dir: str, extractor=None) -> DataFrame:
    """Document fields from a supplied extractor over each decoded file's clauses."""
    from pyspark.sql import functions as F

    from clausewise.operators import models

    decoded = decoded_files(spark, tables_dir).where(F.col("error").isNull())
    docs = decoded.select("path", F.transform(extract.clause_array(F.col("pages")), lambda c: c["content_text"]).alias("clauses"))
    return models.extract_fields_with(docs, extractor or models.pattern_extractor)
