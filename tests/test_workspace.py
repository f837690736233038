from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from feedgate import ConfigurationError
from feedgate.workspace import materialize, shared_folder


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(shared_folder(spark)).path)
        for file in files
    )


def test_session_checkpoint_dir_takes_precedence():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://host.invalid/shared/"}
    )
    assert shared_folder(session) == "hdfs://host.invalid/shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
