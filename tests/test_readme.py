import re
from pathlib import Path


def test_readme_examples_run(spark, data_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {
        "spark": spark,
        "tables_folder": str(data_dir / "sf0.001"),
        "output": tmp_path,
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["result"].data.collect() == [(380,)]
