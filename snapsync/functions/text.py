"""Text helpers shared by identity matching and the planning audit trail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of the audit line prepended to a work order's progress on re-planning:
# "<dd.MM.yyyy> Planned hours updated. Was <old> now <new>" then LF, CR.
NOTE_LABEL = " Planned hours updated. Was "
NOTE_NEW_LABEL = " now "
NOTE_LINE_END = "\n\r"


def normal_mail(c: Column) -> Column:
    """Outer white space removed, then lower-cased; blank becomes NULL."""
    trimmed = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def audit_note(as_of: dt.date | str, old_hours: Column, new_hours: Column, previous: Column,
               label: str = NOTE_LABEL, new_label: str = NOTE_NEW_LABEL) -> Column:
    """Dated audit line followed by the previous progress text (NULL counts as '')."""
    when_text = F.date_format(F.lit(str(as_of)).cast("date"), "dd.MM.yyyy")
    return F.concat(
        when_text, F.lit(label), old_hours.cast("string"), F.lit(new_label),
        new_hours.cast("string"), F.lit(NOTE_LINE_END), F.coalesce(previous, F.lit("")),
    )
