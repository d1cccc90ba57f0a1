"""Check that the README examples run as written and all commands and query families are listed."""

import re
from pathlib import Path

from cupel.catalog import QUERIES
from cupel.cli import batch, streams
from cupel.sources.tables import read_input

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_python_examples_run(spark, small, tmp_path):
    namespace = {
        "spark": spark,
        "lake": str(tmp_path),
        "orders": read_input(spark, small, "shop_orders"),
        "customers": read_input(spark, small, "shop_customers"),
        "updates": read_input(spark, small, "customer_updates"),
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert (
        namespace["good"].count() + namespace["bad"].count()
        == namespace["orders"].count()
    )
    assert {row.change for row in namespace["changed"].collect()} == {
        "inserted",
        "updated",
    }


def test_readme_mentions_every_command_and_query_family():
    assert [
        c.name for c in (*batch.COMMANDS, *streams.COMMANDS) if c.name not in README
    ] == []
    assert [
        name for name in QUERIES if f"`{name.partition('_')[0]}_" not in README
    ] == []
