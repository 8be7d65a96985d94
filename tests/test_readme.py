"""Tests that the README examples run as written and that every job is documented."""

import re
from pathlib import Path

from tableferry.cli import jobs

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_run(spark, small_extract, tmp_path):
    namespace = {"spark": spark, "extract": small_extract, "target": str(tmp_path)}
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
    ):
        exec(example, namespace)
    employees_df = namespace["migration"].store("employees").read()
    assert {row.partition_name for row in employees_df.collect()} == {"early", "later"}
    assert not spark.table("v_store_takings").isEmpty()


def test_every_job_is_documented():
    assert jobs().keys() <= set(
        re.findall(r"`(\w+)`", README.read_text(encoding="utf-8"))
    )
