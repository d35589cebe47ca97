"""Tests for Python worker imports and memory reuse, each run in a separate process."""

import pickle
import platform
import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

from tests.test_boosting import FEATURES, LABELS, make_training_df, make_training_sets
from worthline.ml.binning import fit_bins
from worthline.ml.histograms import binned_pieces

PAGE_FAULT_SCRIPT = """
import resource
from worthline.short_tasks import shorten_delays

def pages_fetched():
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    block = [b"x" * (4 << 20) for _ in range(6)]
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before

shorten_delays()
print(max([pages_fetched() for _ in range(5)][2:]))
"""


def run_python_script(script):
    repo_root = Path(__file__).parents[1]
    return subprocess.check_output(
        [sys.executable, "-c", script], cwd=repo_root, text=True
    )


def get_modules_loaded_by_task(pickled_task, tmp_dir):
    """Run a task in a new process, consume its results, and return the loaded module names."""
    (path := tmp_dir / "task").write_bytes(pickled_task)
    run_statement = f"assert list(pickle.load(open({str(path)!r}, 'rb'))())"
    return set(
        run_python_script(
            f"import pickle, sys; {run_statement}; print(*sys.modules)"
        ).split()
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="The setting is one of glibc's."
)
def test_memory_is_reused_between_blocks():
    assert int(run_python_script(PAGE_FAULT_SCRIPT)) < 100


def test_tree_training_worker_does_not_import_mllib_or_pandas():
    loaded_modules = run_python_script(
        "import sys, worthline.ml.histograms; print(*sys.modules)"
    ).split()
    assert not {"pandas", "pyspark.ml"} & set(loaded_modules)


def test_tree_training_worker_does_not_import_pyarrow():
    loaded_modules = run_python_script(
        "import sys, worthline.ml.histograms; print(*sys.modules)"
    ).split()
    assert "pyarrow" not in loaded_modules


def test_binning_worker_does_not_import_pandas(spark, tmp_path):
    training_df = make_training_sets(make_training_df(spark, FEATURES, LABELS)).rows
    batches = training_df.withColumnRenamed("uid", "key").toArrow().to_batches()
    task = partial(binned_pieces, dict(fit_bins(training_df, ["set"], 128)), batches)
    assert "pandas" not in get_modules_loaded_by_task(pickle.dumps(task), tmp_path)
