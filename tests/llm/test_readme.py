"""Check that the README example runs. The secret key is a dummy value."""

import re
from pathlib import Path

from pyspark.sql.functions import avg, length

from loadtally import llm
from loadtally.sources.tables import read_table


def test_readme_example_produces_packed_sequences(spark, sample_dir):
    readme = Path(llm.__file__).with_name("README.md").read_text("utf-8")
    namespace = {"docs": read_table(spark, sample_dir, "documents"), "secret": "key"}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert 2000 < namespace["sequences"].agg(avg(length("ids") / 2)).first()[0] <= 2048
