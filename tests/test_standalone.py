"""The package imports on its own, without anything beside it."""

import shutil
import subprocess
import sys
from pathlib import Path


def test_package_imports_alone(tmp_path):
    src = Path(__file__).resolve().parents[1] / "claimlake"
    shutil.copytree(src, tmp_path / "claimlake", ignore=shutil.ignore_patterns("__pycache__"))
    modules = sorted(
        ".".join(p.relative_to(tmp_path).with_suffix("").parts)
        for p in (tmp_path / "claimlake").rglob("*.py")
    )
    code = "import importlib\nfor m in %r:\n    importlib.import_module(m.removesuffix('.__init__'))\n" % modules
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
