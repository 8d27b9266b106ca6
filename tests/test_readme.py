"""Check that the README example runs as written and returns the expected results."""

import json
import re
from pathlib import Path
from cohortspark.plans.repository import SCHEMAS
from tests.support import column, create_df, create_policies_df, collect_tuples

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_example(spark, tmp_path):
    samples = [
        ("a", 12, "Blood, blood"),
        ("b", 30, "blood and saliva"),
        ("shallow", 2, "blood"),
        ("hidden", 20, "blood"),
    ]
    records = (
        {"sample_id": name, "population": "VEL", "depth": depth, "notes": notes}
        for name, depth, notes in samples
    )
    (tmp_path / "samples.json").write_text("\n".join(map(json.dumps, records)))
    roots = [("S", "a"), ("S", "b"), ("S", "shallow"), ("T", "hidden")]
    namespace = {
        "spark": spark,
        "intake_dir": str(tmp_path / "samples.json"),
        "output_dir": str(tmp_path / "output"),
        "snapshots": create_df(
            spark, SCHEMAS["snapshots"], [{"snapshot_id": "S"}, {"snapshot_id": "T"}]
        ),
        "snapshot_roots": create_df(spark, SCHEMAS["snapshot_roots"], roots),
        "policies": create_policies_df(spark, **{"ann@lab.example": ["S"]}),
    }
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert collect_tuples(namespace["response"].hits, "row_no", "root_id") == [
        (1, "a"),
        (2, "b"),
    ]
    assert column(namespace["response"].aggregations["populations"], "doc_count") == [2]
