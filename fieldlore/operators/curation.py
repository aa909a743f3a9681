"""Detect manually written or approved definitions that could silently go stale or be overwritten.

A rebuild keeps a curated definition even if its field has changed, and a queued patch overwrites
it regardless of its status.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lower, regexp_replace

from fieldlore.functions import rules
from fieldlore.functions.text import is_not_blank
from fieldlore.operators.frames import fill_blanks, get_latest_per_key
from fieldlore.operators.master import build_master_base


def _filter_curated(master: DataFrame) -> DataFrame:
    is_curated = rules.has_status(rules.CURATED) & is_not_blank("field_definition")
    return fill_blanks(master.where(is_curated))


def outdated_definitions(master: DataFrame, fields: DataFrame) -> DataFrame:
    """Find the curated fields whose name or type has changed in the field table.

    Names are compared case-insensitively, on letters and digits only. A name or type that is blank
    on either side is treated as unknown rather than changed.
    """
    current_fields = build_master_base(fields).selectExpr(
        "columnid", "field_name AS new_name", "field_type AS new_type"
    )
    old_name, new_name = (
        regexp_replace(lower(name), r"[^\p{L}\p{N}]", "")
        for name in ("field_name", "new_name")
    )
    name_changed = (old_name != "") & (new_name != "") & (old_name != new_name)
    type_changed = expr(
        "field_type != '' AND new_type != '' AND field_type != new_type"
    )
    changed_fields = (
        _filter_curated(master)
        .join(current_fields, "columnid")
        .where(name_changed | type_changed)
    )
    return changed_fields.selectExpr(
        "columnid",
        "data_steward",
        "field_definition",
        "field_name AS old_name",
        "new_name",
        "field_type AS old_type",
        "new_type",
    )


def overwritten_definitions(master: DataFrame, queue: DataFrame) -> DataFrame:
    """Find curated definitions the queue would overwrite or clear, with the patch responsible."""
    definition_patches = queue.where(
        is_not_blank("columnid") & isnotnull("field_definition")
    ).selectExpr(
        "columnid", "field_definition AS new_definition", "patch_no", "job_name"
    )
    patched = _filter_curated(master).join(
        get_latest_per_key(definition_patches, ["columnid"], "patch_no"), "columnid"
    )
    return patched.where("new_definition != field_definition").selectExpr(
        "columnid",
        "data_steward",
        "status",
        "field_definition AS old_definition",
        "new_definition",
        "patch_no",
        "job_name",
    )
