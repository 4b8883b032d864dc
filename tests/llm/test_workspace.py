from pathlib import Path
from urllib.parse import urlparse

from bondlake.llm.workspace import Workspace, store


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark, "example") as workspace:
        intermediate_df = workspace.store(spark.range(10), "numbers")
        files = [Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()]
        assert files and all(file.exists() for file in files)
        result_df = store(intermediate_df.selectExpr("sum(id) AS total"), "example")
    assert not any(file.exists() for file in files)
    assert result_df.first().total == 45
