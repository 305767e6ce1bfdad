"""Tests that text is preserved when the JVM default charset is not UTF-8, as in many containers."""

import json
import subprocess
import sys
from pathlib import Path

JOB_SCRIPT = """
import json, sys
from pyspark.sql import SparkSession
from starsift.operators.pairs import parse_pairs
from starsift.operators.reviews import parse_payloads

spark = (
    SparkSession.builder.master("local[1]")
    .config("spark.ui.enabled", "false")
    .config("spark.driver.extraJavaOptions", "-Dfile.encoding=US-ASCII")
    .getOrCreate()
)
parsed = parse_pairs(parse_payloads(spark.read.text(sys.argv[1]).toDF("payload")))
print(json.dumps(parsed.select("content", "anchor", "positive").first()))
"""


def test_preserves_unicode_with_ascii_jvm_charset(tmp_path):
    (tmp_path / "in.jsonl").write_text(
        '{"content":"rất tốt 😡","review":"é","movie":7}', "utf-8"
    )
    result = subprocess.run(
        [sys.executable, "-c", JOB_SCRIPT, str(tmp_path)],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert json.loads(result.stdout) == ["rất tốt 😡", "é", None]
