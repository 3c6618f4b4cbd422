"""The README lists exactly the available jobs, each with a description."""

from __future__ import annotations

import os
import re

from spendlens.__main__ import available


def test_readme_lists_every_job():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    with open(os.path.join(root, "README.md")) as f:
        text = f.read()
    section = text.split("## Jobs", 1)[1].split("\n## ", 1)[0]
    listed = set(re.findall(r"^- `([a-z_]+)`:", section, flags=re.M))
    jobs = available()
    assert listed == set(jobs)
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())
