"""End-to-end tests for the CLI jobs, from a URL file to a saved model."""

import json

import pytest

from starsift.cli import main
from starsift.ml.store import ModelStore
from starsift.sources.folders import SnapshotTable
from starsift.sources.lake import Lake
from starsift.streaming.scoring import LiveScores
from tests.support import START, review_json, collect_sorted_rows, write_table


def run(*args):
    main(list(map(str, args)))


def test_pipeline_runs_from_root_urls_to_served_model(spark, tmp_path):
    harvest_dir = tmp_path / "harvest"
    pipeline_dir = tmp_path / "flow"
    examples = [("came here broken", 1), ("works very well", 5)] * 60
    reviews = [json.loads(review_json(*example)) for example in examples]
    (tmp_path / "roots.txt").write_text("/home/c1\n")
    category_html = '<div class="TreeSubItem"><a href="/lamps/c2">Lamps</a></div>'
    write_table(tmp_path, "category_pages", [(1, "/home/c1", START, category_html)])
    listing_json = '{"data":[{"url_path":"a-p3.html"}]}'
    write_table(tmp_path, "listing_responses", [(1, "2", 1, START, listing_json)])
    write_table(
        tmp_path,
        "review_responses",
        [(1, "3", 1, START, json.dumps({"data": reviews}))],
    )

    run(
        "discover",
        tmp_path / "roots.txt",
        tmp_path / "category_pages.parquet",
        harvest_dir,
    )
    urls_path = harvest_dir / "categories/v000001"
    run("product-lists", urls_path, tmp_path / "listing_responses.parquet", harvest_dir)
    run("review-dumps", tmp_path / "review_responses.parquet", harvest_dir)
    run("ingest", harvest_dir / "review_dumps", pipeline_dir)
    run("merge", pipeline_dir / "topics/committed-raw", pipeline_dir / "lake")
    run("compact", pipeline_dir / "lake")
    run("backfill", pipeline_dir / "lake", tmp_path / "models")

    lake = Lake(spark, f"{pipeline_dir}/lake")
    assert collect_sorted_rows(lake.read().select("content", "rating")) == sorted(
        examples
    )
    assert ModelStore(spark, f"{tmp_path}/models").days("logistics") == lake.days()

    run(
        "drain", pipeline_dir / "topics/raw", tmp_path / "drained", tmp_path / "backlog"
    )
    run("promote", tmp_path / "models", "--day", lake.days()[0])
    run(
        "serve",
        tmp_path / "models",
        tmp_path / "drained",
        tmp_path / "live",
        "--batch-bytes",
        9,
    )
    assert LiveScores(spark, f"{tmp_path}/live/scores").read().count() == len(examples)


def test_query_command_writes_result(spark, tmp_path):
    write_table(tmp_path, "product_lists", [("a.txt", 1, "ip15-p7.html")])
    run("query", "harvest.product_id_audit", tmp_path, "--output", tmp_path / "audit")
    assert collect_sorted_rows(SnapshotTable(spark, f"{tmp_path}/audit").read()) == [
        ("a.txt", 1, 7, 15, True)
    ]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert "train-pairs" in capsys.readouterr().out
