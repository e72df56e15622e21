import re
from pathlib import Path

from cytoscore import llm
from tests.llm.corpora import documents, make_text_df


def test_readme_python_example_runs(spark, capsys):
    # The password is a dummy test value.
    texts = ["my password=made-up-one", "my password=made-up-one", "a test item"]
    namespace = {
        "documents": documents(spark, texts),
        "benchmark": make_text_df(spark, [(1, "A test item?")], "item_id"),
    }
    readme = Path(llm.__file__).with_name("README.md").read_text()
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    stdout = capsys.readouterr().out
    assert stdout.count("password=[assign]") == 1 and "test item" not in stdout
