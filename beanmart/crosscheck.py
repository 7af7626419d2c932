"""Each query stated a second time, in DuckDB SQL, so that tests can compare the two.

The statements lie in the ``sql`` folder of each package, one ``SELECT`` per file. A statement reads the raw
tables, or other statements by their file name. A line ``-- using a = b`` makes everything that the
statement builds on read statement ``b`` in place of ``a``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b")
_USING_DIRECTIVE_PATTERN = re.compile(r"^-- using (\w+) = (\w+)$", re.MULTILINE)
_COMMENT_PATTERN = re.compile(r"^\s*--.*\n", re.MULTILINE)


class SqlLibrary:
    """The statements of this library, and of any further folders."""

    def __init__(self, further: Iterable[Path] = ()):
        roots = [Path(__file__).parent, *further]
        self._texts = {
            path.stem: path.read_text("utf-8")
            for root in roots
            for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        """One self-contained query: the named statement, preceded by all that it builds on."""
        swaps = dict(_USING_DIRECTIVE_PATTERN.findall(self._texts[name]))
        steps: dict[str, str] = {}

        def include_inputs(statement: str) -> str:
            body = _COMMENT_PATTERN.sub("", self._texts[statement]).strip()
            for read in _TABLE_REFERENCE_PATTERN.findall(body):
                if read in steps:
                    continue
                if read in swaps:
                    steps[read] = self[swaps[read]]
                elif read in self:
                    steps[read] = (
                        self[read]
                        if _USING_DIRECTIVE_PATTERN.search(self._texts[read])
                        else include_inputs(read)
                    )
            return body

        query = include_inputs(name)
        prelude = ",\n".join(
            f"{step} AS MATERIALIZED (\n{body}\n)" for step, body in steps.items()
        )
        return f"WITH {prelude}\nSELECT * FROM (\n{query}\n)" if steps else query
