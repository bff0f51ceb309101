"""Contract tables kept up to date file by file, without reading earlier contracts again.

Every run that brings files adds one folder ``run=N`` to each table: the elements of the new files, their sums for
the reports, their catalog rows, search chunks and text vectors. Nothing else is extracted or embedded. When a file is a later
version of a known contract, the run also lists what it replaces, and readers leave those rows out. The run's
list of file versions is written last and commits it; what a failed run left is overwritten by the next.

The insights are summed again from the stored sums of each document, some ten rows for each, so they equal those
of a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clausewise.operators import chunks as chunk_ops
from clausewise.operators import extract, gold, silver, textsearch
from clausewise.plans.extraction import EXTRACTED_COMMENT
from clausewise.session import work_dir
from clausewise.sources.tables import materialize, read_table, register_table
from clausewise.streaming import ingest, sinks

RUN = "run"
ELEMENTS, CLEAN, QUARANTINE = "contract_elements_extracted", "contract_elements_clean", "contract_files_quarantine"
SUMS, CATALOG, INSIGHTS = "document_sums", "contract_catalog_built", "contract_insights"
CHUNKS, VECTORS = "index_chunks_built", "index_vectors"
CHANGES, REPLACED, VERSIONS = "clause_changes", "replaced_contracts", "contract_versions"

CHANGE_SCHEMA = "path string, version int, content_text string, n_before bigint, n_after bigint"
REPLACED_SCHEMA = "path string, element_id bigint, replaced_run int"

#: Layer and comment of the tables that grow by a folder with every run.
TABLES = {
    ELEMENTS: ("silver", EXTRACTED_COMMENT),
    CLEAN: ("silver", silver.SILVER_COMMENT),
    CATALOG: ("gold", "Per-contract catalog built from the extracted elements"),
    CHUNKS: ("gold", "Clauses to search, with document and page"),
    VECTORS: ("gold", "Term counts of the clauses to search"),
    CHANGES: ("gold", "Clauses that a version of a contract added or removed"),
    REPLACED: ("bronze", "Elements of contract versions that later ones replaced"),
}

Step = Callable[[DataFrame], DataFrame]


def _folder(root: str, table: str, run: int) -> str:
    return f"{root.rstrip('/')}/{table}/{RUN}={run}"


def last_run(spark: SparkSession, root: str) -> int:
    """The latest run that was completed, 0 if there is none."""
    fs, pattern = sinks._fs_path(spark, f"{root.rstrip('/')}/{VERSIONS}/{RUN}=*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return max((int(s.getPath().getParent().getName().split("=", 1)[1]) for s in found), default=0)


def read_runs(spark: SparkSession, root: str, table: str, up_to: int | None = None) -> DataFrame | None:
    """All rows that completed runs wrote to ``table``, with the ``run`` of each; None before the first run."""
    last = last_run(spark, root) if up_to is None else up_to
    if not last:
        return None
    folders = [_folder(root, table, n) for n in range(1, last + 1)]
    return spark.read.option("basePath", f"{root.rstrip('/')}/{table}").parquet(*folders)


def _current(spark: SparkSession, root: str, table: str, up_to: int) -> DataFrame:
    rows, replaced = read_runs(spark, root, table, up_to), read_runs(spark, root, REPLACED, up_to)
    key, listed = ("chunk_id", "element_id") if table in (CHUNKS, VECTORS) else ("path", "path")
    # only elements of amended contracts are listed
    gone = replaced.select(F.col(listed).alias(key), F.col("replaced_run").alias(RUN)).distinct()
    return rows.join(gone, [key, RUN], "left_anti").select(*rows.columns)


def current(spark: SparkSession, root: str, table: str, up_to: int | None = None) -> DataFrame | None:
    """The rows of ``table`` that belong to the latest version of their contract; None before the first run."""
    last = last_run(spark, root) if up_to is None else up_to
    return _current(spark, root, table, last) if last else None


def clause_changes(clauses: DataFrame) -> DataFrame:
    """The clauses whose number differs between a version of a contract and the one before it.

    ``clauses`` has ``path``, ``version``, ``content_text`` and ``first`` and ``last``, the versions of the path that it holds.
    Texts are compared exactly; clauses that only moved give no row. Each clause counts once for its own version and once
    for the next.
    """
    counted = clauses.groupBy("path", "version", "content_text", "first", "last").agg(F.count("*").alias("n"))
    sides = F.array(
        F.struct("version", F.lit(0).cast("long").alias("before"), F.col("n").alias("after")),
        F.struct((F.col("version") + 1).alias("version"), F.col("n").alias("before"), F.lit(0).cast("long").alias("after")),
    )
    each = counted.select("path", "content_text", "first", "last", F.explode(sides).alias("s"))
    each = each.filter((F.col("s.version") > F.col("first")) & (F.col("s.version") <= F.col("last")))
    compared = each.groupBy("path", F.col("s.version").alias("version"), "content_text").agg(
        F.sum("s.before").alias("n_before"), F.sum("s.after").alias("n_after")
    )
    return compared.filter(F.col("n_before") != F.col("n_after"))


def _numbered(decoded: DataFrame, known: DataFrame | None) -> DataFrame:
    """The decoded files with their ``version``, counted on from the ``stored`` one, and the path's ``last`` one.

    Files older than the stored version came too late to count.
    """
    readable = decoded.filter(F.col("error").isNull())
    if known is None:
        readable = readable.withColumn("stored", F.lit(0))
    else:
        stored = known.join(readable.select("path").distinct(), "path", "left_semi").filter(F.col("version").isNotNull())
        stored = stored.groupBy("path").agg(F.max("version").alias("stored"), F.max("modification_time").alias("since"))
        readable = readable.join(stored, "path", "left").fillna(0, "stored")
        readable = readable.filter(F.col("since").isNull() | (F.col("modification_time") > F.col("since")))
    by_path = Window.partitionBy("path")
    return readable.withColumns({
        "version": F.col("stored") + F.row_number().over(by_path.orderBy("modification_time")),
        "last": F.col("stored") + F.count("*").over(by_path).cast("int"),
    })


def _changes(versions: DataFrame, old: DataFrame | None) -> DataFrame:
    """``clause_changes`` of the new versions and the stored elements that they replace."""
    text = F.explode(extract.clause_array(F.col("pages"))["content_text"]).alias("content_text")
    columns = ["path", "version", F.greatest("stored", F.lit(1)).alias("first"), "last"]
    clauses = versions.filter(F.col("last") > 1).select(*columns, text)
    if old is not None:
        replaced = versions.filter(F.col("version") == F.col("stored") + 1).withColumn("version", F.col("stored")).select(*columns)
        clauses = clauses.unionByName(old.join(replaced, "path").select(*clauses.columns))
    return clause_changes(clauses)


def _carried(elements: DataFrame, old: DataFrame) -> DataFrame:
    """``new`` ids of searchable elements whose contract had the same text before, with the ``chunk_id`` it had."""
    kept = silver.confidence_kept(F.col("confidence_score")) & F.col("content_text").isNotNull()
    before = old.filter(kept).groupBy("path", "content_text").agg(F.min("element_id").alias("chunk_id"))
    return elements.filter(kept).join(before, ["path", "content_text"]).select(F.col("element_id").alias("new"), "chunk_id")


def _add(
    spark: SparkSession, root: str, files: DataFrame, decode: Step, embed: Step, amend: bool, ingest_batch: int | None = None
) -> int:
    """Write one run with the versions in ``files``; only with ``amend`` may they replace stored ones."""
    last = last_run(spark, root)
    run = last + 1

    def write(table: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(_folder(root, table, run))
        return spark.read.parquet(_folder(root, table, run))

    # versions of one path are told apart while their contents are decoded
    decoded = decode(files.withColumn("path", F.struct("path", "modification_time")))
    decoded = materialize(decoded.select("path.*", "pages", "error"), "decoded")
    write(QUARANTINE, decoded.filter(F.col("error").isNotNull()).select("path", "modification_time", "error"))
    known = read_runs(spark, root, VERSIONS, last) if amend and last else None
    versions = materialize(_numbered(decoded, known), "versions")
    latest = versions.filter(F.col("version") == F.col("last"))
    elements = write(ELEMENTS, extract.extract_elements(latest))
    if clash := extract.repeated_ids(elements).first():
        raise ValueError(f"two elements have the id {clash['element_id']}: rename one of their files")
    chunks = write(CHUNKS, chunk_ops.build_chunks(elements))

    if known is None:
        old = None
        gone = spark.createDataFrame([], REPLACED_SCHEMA)
        vectors = embed(chunks)
    else:
        amended = latest.filter(F.col("stored") > 0).select("path")
        old = materialize(current(spark, root, ELEMENTS, last).join(amended, "path", "left_semi"), "amended")
        gone = old.select("path", "element_id", F.col(RUN).alias("replaced_run"))
        carried = materialize(_carried(elements, old), "carried")
        same = current(spark, root, VECTORS, last).join(carried, "chunk_id").select(F.col("new").alias("chunk_id"), "bucket", "tf")
        unseen = chunks.join(carried.select(F.col("new").alias("chunk_id")), "chunk_id", "left_anti")
        vectors = embed(unseen).unionByName(same)
    write(VECTORS, vectors)
    write(REPLACED, gone)
    write(CHANGES, _changes(versions, old).select("path", "version", "content_text", "n_before", "n_after"))
    clean = write(CLEAN, silver.clean_elements(elements))
    write(SUMS, gold.document_sums(clean))
    write(CATALOG, gold.build_catalog(elements))
    write(INSIGHTS, gold.insights_of_sums(_current(spark, root, SUMS, run)))
    seen = decoded.join(versions.select("path", "modification_time", "version"), ["path", "modification_time"], "left")
    write(VERSIONS, seen.select("path", "modification_time", "version", F.lit(ingest_batch).cast("long").alias("ingest_batch")))
    return run


def register(spark: SparkSession, root: str) -> None:
    """Point the named tables at what the completed runs wrote; replaced rows are left out by views."""
    last = last_run(spark, root)
    if not last:
        return
    runs = " ".join(f"PARTITION ({RUN} = {n})" for n in range(1, last + 1))
    for table, (layer, comment) in TABLES.items():
        register_table(spark, f"{table}_runs", f"{root.rstrip('/')}/{table}", layer, comment)
        spark.sql(f"ALTER TABLE {table}_runs ADD IF NOT EXISTS {runs}")
    for table, (layer, _) in TABLES.items():
        if table != REPLACED:
            key, listed = ("chunk_id", "element_id") if table in (CHUNKS, VECTORS) else ("path", "path")
            spark.sql(
                f"CREATE OR REPLACE VIEW {table}_current TBLPROPERTIES ('quality' = '{layer}') AS SELECT t.* FROM {table}_runs t "
                f"LEFT ANTI JOIN {REPLACED}_runs r ON t.{key} = r.{listed} AND t.{RUN} = r.replaced_run"
            )
    register_table(spark, INSIGHTS, _folder(root, INSIGHTS, last), "gold", gold.GOLD_COMMENT)


def refresh_new_contracts(
    spark: SparkSession, landing_dir: str, root: str, decode: Step = extract.decode, embed: Step = textsearch.embed_chunks
) -> int | None:
    """Take in the files that arrived in ``landing_dir`` since the last refresh; returns the run, or None if there are none.

    ``decode`` turns file rows into ``path``, ``pages`` and ``error``; ``embed`` makes ``chunk_id``, ``bucket`` and ``tf`` of
    chunks. Only new files are decoded, and only their chunks embedded. A file that is rewritten
    in place is not read again; ``amend_contracts`` takes such versions.
    """
    bronze_dir = f"{root.rstrip('/')}/contract_files_bronze"
    ingest.ingest(spark, landing_dir, bronze_dir, f"{root.rstrip('/')}/_checkpoints/contract_files_bronze")
    run = None
    if sinks.has_batches(spark, bronze_dir):
        versions = read_runs(spark, root, VERSIONS)
        done = versions.agg(F.max("ingest_batch")).first()[0] if versions is not None else None
        new = sinks.read_batches_with_id(spark, bronze_dir).filter(F.col(sinks.BATCH_COLUMN) > (-1 if done is None else done))
        latest = new.agg(F.max(sinks.BATCH_COLUMN)).first()[0]
        if latest is not None:
            run = _add(spark, root, new.drop(sinks.BATCH_COLUMN), decode, embed, False, latest)
    register(spark, root)
    return run


def new_versions(files: DataFrame, known: DataFrame | None) -> DataFrame:
    """One row for each version of a path that ``known`` lacks; empty and hidden files are none.

    Versions are told by path and time, so only these keys are grouped and compared, not the contents.
    """
    name = extract.document_name(F.col("path"))
    files = files.filter((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))
    keys = files.groupBy("path", "modification_time").agg(F.count("*").alias("copies"))
    if known is not None:
        keys = keys.join(known, ["path", "modification_time"], "left_anti")
    found = files.join(extract.checked_broadcast(keys), ["path", "modification_time"])
    several = found.filter(F.col("copies") > 1).dropDuplicates(["path", "modification_time"])
    return found.filter(F.col("copies") == 1).unionByName(several).drop("copies")


def amend_contracts(
    spark: SparkSession, root: str, files: DataFrame, decode: Step = extract.decode, embed: Step = textsearch.embed_chunks
) -> int | None:
    """Take in new versions of contracts, known or not; returns the run, or None if all were taken in before.

    The latest version of a path replaces its clauses in all tables; ``clause_changes`` tells what each version changed. Only
    clauses whose text the contract did not have before are embedded.
    """
    new = new_versions(files, read_runs(spark, root, VERSIONS))
    run = _add(spark, root, new, decode, embed, True) if new.select("path").limit(1).count() else None
    register(spark, root)
    return run


def apply_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the contract tables from all versions of all files; returns the clauses that each later version changed."""
    root, pages = work_dir(spark, "contracts"), read_table(spark, tables_dir, "pdf_pages")
    files = read_table(spark, tables_dir, "contract_files")
    amend_contracts(spark, root, files, lambda new: extract.decode_with_pages(new, pages))
    changes = read_runs(spark, root, CHANGES)
    return spark.createDataFrame([], CHANGE_SCHEMA) if changes is None else changes.drop(RUN)
