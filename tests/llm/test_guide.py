"""Check that the example in the package README runs as written."""

import re
from pathlib import Path

from cupel.llm import queries
from cupel.llm.word_encoder import tokenizer_file


def test_readme_example_runs(spark, small, tmp_path):
    readme = Path(queries.__file__).with_name("README.md").read_text(encoding="utf-8")
    namespace = {
        "spark": spark,
        "lake": str(tmp_path),
        "docs": queries.read_corpus_table(spark, small),
        "tokenizer": tokenizer_file(queries.BYTE_LEVEL_TOKENIZER),
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert namespace["costs"].count() == 10
    sequences = namespace["sequences"].collect()
    assert sequences and all(
        len(row.ids) == 4 * sum(row.lengths) <= 4096 for row in sequences
    )
