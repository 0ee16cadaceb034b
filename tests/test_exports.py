"""Export and publishing jobs: the written files are read back with plain
Python and must hold exactly the rows and values of the export views."""

from __future__ import annotations

import csv
import glob
import json
import os

import pytest

from jobloom.plans import stored
from jobloom.sources import sinks
from tests.helpers import norm

FOLDER = "sf0.01"
SITE = "karyab"


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/{FOLDER}"


def part_files(path, suffix):
    return sorted(glob.glob(os.path.join(path, f"part-*{suffix}")))


def test_json_export_round_trip(spark, root, scratch):
    got = {r.id: (r.salary_min, r.key_count) for r in stored.json_export(spark, root, out_root=scratch).collect()}
    view = stored.job_export_view(spark, root).collect()
    assert set(got) == {r.id for r in view}
    folder = f"{scratch}/{SITE}_20270101_000000"
    objects = [json.loads(line) for f in part_files(f"{folder}/jobs.jsonl", ".json") for line in open(f, encoding="utf-8")]
    assert len(objects) == len(view)
    by_id = {o["id"]: o for o in objects}
    for r in view:
        o = by_id[r.id]
        assert len(o) == 16 and got[r.id][1] == 16
        expected = None if r.salary_min is None else f"{r.salary_min:.2f}"
        assert o["salary_min"] == expected == got[r.id][0]
        assert o["title"] == r.title and o["skills"] == r.skills
        assert o["scraped_at"].endswith("+00:00") and len(o["scraped_at"].split(".")[1]) == 12
    header = [json.loads(line) for f in part_files(f"{folder}/header.json", ".json") for line in open(f)]
    assert header == [{"source": SITE, "exported_at": "2027-01-01T00:00:00.000000+00:00",
                       "job_count": len(view), "company_count": stored.company_export_view(spark, root).count()}]


def test_flat_export_round_trip(spark, root, scratch):
    view = {r.id: r for r in stored.job_export_view(spark, root).collect()}
    raw = {r.id: r for r in spark.read.parquet(f"{root}/job_posts.parquet").collect()}

    def flat(values):
        return None if values is None else " | ".join(values)

    want = sorted((i, flat(raw[i].benefits), flat(raw[i].technologies), flat(raw[i].languages), flat(v.skills))
                  for i, v in view.items())
    got = sorted(tuple(r) for r in stored.flat_export(spark, root, out_root=scratch).collect())
    assert got == want
    files = part_files(f"{scratch}/{SITE}_20270101_000000/jobs.csv", ".csv")
    with open(files[0], encoding="utf-8", newline="") as handle:
        header = next(csv.reader(handle))
    assert header[0] == "id" and len(header) == 31
    lines = sum(1 for f in files for _ in csv.DictReader(open(f, encoding="utf-8", newline="")))
    assert lines == len(view)


def test_empty_site_still_gets_headers(spark, root, scratch):
    rows = stored.flat_export(spark, root, site_code="kaarvan", out_root=scratch).collect()
    assert rows == []
    files = part_files(f"{scratch}/kaarvan_20270101_000000/jobs.csv", ".csv")
    assert files and open(files[0], encoding="utf-8").readline().startswith("id,")


def test_export_source_counts(spark, root, scratch):
    counts = {r.output: r.rows for r in stored.export_source(spark, root, out_root=scratch).collect()}
    jobs = stored.job_export_view(spark, root).count()
    companies = stored.company_export_view(spark, root).count()
    assert counts == {"jobs_json": jobs, "companies_json": companies, "header": 1,
                      "jobs_csv": jobs, "companies_csv": companies}


def test_publish_tables(spark, root, scratch):
    got = {r.table_name: r.row_count for r in stored.publish_tables(spark, root, out_root=scratch).collect()}
    for name, n in got.items():
        assert n == spark.read.parquet(f"{root}/{name}.parquet").count()
    assert os.path.isdir(f"{scratch}/{stored.DEFAULT_PUBLISH_RUN}/{sinks.RUN_MARKER}")
    assert sinks.latest_published_run(spark, scratch) == stored.DEFAULT_PUBLISH_RUN
    # A folder without a run marker (an unfinished run) is never read.
    spark.read.parquet(f"{root}/places.parquet").write.parquet(f"{scratch}/publish-zzz/places")
    assert sinks.latest_published_run(spark, scratch) == stored.DEFAULT_PUBLISH_RUN
    assert norm(sinks.read_published(spark, scratch, "places").count()) == got["places"]
