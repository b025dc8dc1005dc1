"""The library imports without a running Spark session."""

from __future__ import annotations

import os
import subprocess
import sys

MODULES = ["tallyscope.plans.words", "tallyscope.plans.batches", "tallyscope.plans.lifecycle",
           "tallyscope.plans.progress", "tallyscope.plans.metrics", "tallyscope.plans.health",
           "tallyscope.plans.jobs", "tallyscope.plans.streams", "tallyscope.plans.models",
           "tallyscope.streaming.io"]


def test_modules_import_without_a_session():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = "import " + ", ".join(MODULES)
    result = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr[-2000:]
