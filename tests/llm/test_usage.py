"""Smoke tests for the llm subpackage's README examples and CLI."""

import re
from pathlib import Path

from tableferry import llm
from tableferry.llm.__main__ import main


def test_readme_examples_run(spark, small_extract, tmp_path):
    namespace = {"spark": spark, "corpus": small_extract, "output": str(tmp_path)}
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["stored"].selectExpr("sum(length(ids)) / 4").first()[0] >= 50_000


def test_cli_writes_reply_examples(spark, small_extract, tmp_path):
    main(["reply_examples", small_extract, "--output", f"{tmp_path}/examples"])
    assert (
        spark.read.parquet(f"{tmp_path}/examples").first().text.startswith("<|turn|>")
    )
