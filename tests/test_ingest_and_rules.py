"""Stable element ids, supplied decoders, tables read by name, and rules that fail while running."""

from __future__ import annotations

import datetime as dt
import hashlib

from clausewise.operators import extract, quality
from clausewise.streaming import ingest


def files(spark, named):
    when = dt.datetime(2025, 5, 1)
    rows = [(path, when, len(content), bytearray(content)) for path, content in named.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_element_ids_stay_when_files_arrive(spark):
    old = {"/b.txt": b"Lease\nRent is due.", "/c.txt": b"Licence\nFees."}
    ids = lambda named: {
        (r.path, r.element_idx): r.element_id for r in extract.extract_elements(extract.decode(files(spark, named))).collect()
    }
    before, after = ids(old), ids({"/a.txt": b"First of all\nIn order.", **old})
    assert len(set(after.values())) == len(after) == 6
    assert all(after[k] == v for k, v in before.items())


def test_supplied_decoder_reads_pdfs_and_failures_are_set_aside(spark):
    """The PDF contents are made up; the decoder only looks at their last word."""

    def decoder(path, content):
        word = content.split()[-1].decode()
        if word == "broken":
            raise ValueError("no pages")
        return [f"Title\nabout {word}"]

    named = {"/a.pdf": b"%PDF-1.7 rent", "/b.pdf": b"%PDF-1.7 broken", "/c.txt": b"Plain", "/blank.txt": b" \n "}
    decoded = extract.decode_with(files(spark, named), decoder)
    found = {(r.path, r.content_text) for r in extract.extract_elements(decoded).collect()}
    assert found == {("/a.pdf", "Title"), ("/a.pdf", "about rent"), ("/c.txt", "Plain")}
    assert [(r.path, r.error) for r in extract.quarantine(decoded).collect()] == [("/b.pdf", "decoder_error: no pages")]
    assert {r.path for r in extract.extract_fields(decoded).collect()} == {"/a.pdf", "/c.txt"}


def test_stored_pages_bring_pdfs_into_the_elements(spark):
    """The PDF contents and their pages are made up."""
    named = {"/a.pdf": b"%PDF-1.7 one", "/copy.pdf": b"%PDF-1.7 one", "/scan.pdf": b"%PDF-1.7 scan", "/c.txt": b"Plain"}
    sha = hashlib.sha256(named["/a.pdf"]).hexdigest()
    rows = [(sha, 3, "Last page"), (sha, 1, "Title\n\nTerms"), (sha, 2, None), ("0" * 64, 1, "Gone")]
    pages = spark.createDataFrame(rows, "file_sha256 string, page_id int, page_text string")
    decoded = extract.decode_with_pages(files(spark, named), pages)
    found = sorted((r.path, r.element_idx, r.page_id, r.content_text) for r in extract.extract_elements(decoded).collect())
    clauses = [(0, 1, "Title"), (1, 1, "Terms"), (2, 3, "Last page")]
    assert found == [*(("/a.pdf", *c) for c in clauses), ("/c.txt", 0, 1, "Plain"), *(("/copy.pdf", *c) for c in clauses)]
    assert [(r.path, r.error) for r in extract.quarantine(decoded).collect()] == [("/scan.pdf", extract.PDF_WITHOUT_PAGES)]


def test_ingested_table_reads_the_same_by_name(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):
        (landing / f"{i}.txt").write_text(f"contract {i}")
        ingest.ingest(spark, str(landing), str(tmp_path / "bronze"), str(tmp_path / "checkpoint"))
        assert spark.table("contract_files_bronze").count() == ingest.bronze(spark, str(tmp_path / "bronze")).count() == i + 1


def test_a_rule_that_fails_while_running_drops_nothing(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 0.2)], "element_type string, confidence double")
    rules = [
        quality.Rule("fails", "CAST(element_type AS INT) > 0", "drop", "t"),
        quality.Rule("sums", "sum(confidence) > 0", "drop", "t"),
        quality.Rule("works", "confidence > 0.5", "drop", "t"),
    ]
    report = quality.evaluate_rules(spark, rules, {"t": df})
    failed = quality.failed_rules(report)
    assert failed == {"fails", "sums"}
    assert quality.apply_drop_rules(df, rules, "t", failed).count() == 1
    assert {r.rule_name: r.violations for r in report.collect()}["works"] == 1


def test_many_landing_folders_are_listed_in_few_tasks(spark, tmp_path):
    """Every task that lists files sends its own result to Spark's driver."""
    cores, tracker = spark.sparkContext.defaultParallelism, spark.sparkContext.statusTracker()
    folders = 6 * cores + 40
    for i in range(folders):
        (tmp_path / f"landing/{i}").mkdir(parents=True)
        (tmp_path / f"landing/{i}/lease.txt").write_text("Lease")

    def last_stage():
        spark.sparkContext.setJobGroup("mark", "mark")
        spark.range(1).count()
        return max(s for job in tracker.getJobIdsForGroup("mark") for s in tracker.getJobInfo(job).stageIds)

    before = last_stage()
    ingest.ingest(spark, str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "checkpoint"))
    stages = [tracker.getStageInfo(i) for i in range(before + 1, last_stage())]
    assert ingest.bronze(spark, str(tmp_path / "bronze")).count() == folders
    assert max(s.numTasks for s in stages if s) <= 4 * cores
