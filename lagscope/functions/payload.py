"""Decoding of workload payloads.

A payload is ``code1-status`` or ``code1`` alone when the status is null; some
topics append ``|`` and filler text.  The fields are split with built-in string
functions so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A workload code is one to nine ASCII digits, so it always fits in an INT.
CODE_PATTERN = r"\A[0-9]{1,9}\z"


def payload_fields(text: Column) -> dict[str, Column]:
    """Split payload text into its parts.

    head is the part before the first ``|`` (all of it if none); code is the
    head before its first ``-`` (all if none); status is the head after that
    ``-`` and null when the head has no ``-``.  ``valid`` holds when code is 1
    to 9 ASCII digits and status is null or non-empty.
    """
    bar = F.instr(text, "|")
    head = F.when(bar > 0, F.substring(text, F.lit(1), bar - 1)).otherwise(text)
    dash = F.instr(head, "-")
    code = F.when(dash > 0, F.substring(head, F.lit(1), dash - 1)).otherwise(head)
    status = F.when(dash > 0, F.substring(head, dash + 1, F.length(head)))
    code_ok = code.rlike(CODE_PATTERN)
    status_ok = status.isNull() | (F.length(status) > 0)
    return {
        "head": head,
        "code": code,
        "status": status,
        "has_filler": bar > 0,
        "code_ok": code_ok,
        "valid": code_ok & status_ok,
    }
