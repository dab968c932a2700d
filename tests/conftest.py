import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from paddock.operators import models


def data_dir(scale: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("paddock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("paddock.warehouse", tempfile.mkdtemp(prefix="paddock-tests-"))
    yield session
    session.stop()


def smaller(make):
    """The estimators of ``make``, each with three trees or rounds of depth 3."""
    def made(*args):
        found = make(*args)
        for est in found.values() if isinstance(found, dict) else [found]:
            est.set(est.maxDepth, 3)
            est.set(est.maxIter if est.hasParam("maxIter") else est.numTrees, 3)
        return found
    return made


@pytest.fixture
def small_models(monkeypatch):
    """Models small enough for a test."""
    for name in ("basic_estimators", "precision_estimators", "rank_regressors", "class_forest"):
        monkeypatch.setattr(models, name, smaller(getattr(models, name)))
