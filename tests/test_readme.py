import re
import shlex
from pathlib import Path

from cytoscore import cli
from cytoscore.queries.catalog import all_queries

ROOT = Path(__file__).resolve().parent.parent
README = (ROOT / "README.md").read_text()


def test_python_example_runs(spark, tmp_path, capsys):
    parts_df = spark.range(100).selectExpr(
        "id AS part_id",
        "int(id >= 30) AS result",
        "int(id) AS width",
        "float(id % 7) AS weight",
    )
    namespace = {
        "spark": spark,
        "parts": parts_df,
        "new_parts": parts_df.limit(1),
        "model_dir": tmp_path,
    }
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL).group(1), namespace)
    assert "p_faulty" in capsys.readouterr().out


def test_documented_commands_parse_and_all_jobs_are_listed():
    unwrapped = README.replace("\\\n", "")
    for arguments in re.findall(r"^python -m cytoscore (.*)$", unwrapped, re.MULTILINE):
        cli.build_parser().parse_args(shlex.split(arguments))
    assert all(f"`{command}`" in README for command in cli.JOBS)


def test_documented_queries_match_catalog():
    documented = re.findall(
        r"^\| `(\w+)` \| (.*) \|$", (ROOT / "QUERIES.md").read_text(), re.MULTILINE
    )
    assert documented == [
        (name, query.__doc__) for name, query in all_queries().items()
    ]
