"""Row-by-row reference implementations of the workbook jobs, which cannot be expressed in SQL."""

from collections import Counter
from functools import cached_property
from operator import itemgetter

from fieldlore.plans import harvest_sql, submissions_sql
from tests.support.books import UPLOAD_HEADER, read_workbook
from tests.support.compare import run_sql
from tests.support.odd_portal import upload_url
from tests.support.tables import RUN_TIME, read_rows

ATTACHMENT_COLUMNS = ("datasetid", "dataset_name", "attachment_url")
ANSWER_COLUMNS = ("field_definition", "field_alias", "field_type_flag")
DISPLAY_HEADER = (
    "columnID",
    "Dataset Name",
    "Open Data Portal URL",
    "Field Name",
    "Field Type",
    "Field Definition",
    "Field Alias",
    "Field Type Flag",
)
NON_STRING_COLUMNS = """
    global_field field_documented do_not_process privateordeleted data_dictionary_attached
    created_date last_updt_dt_data date_last_changed
""".split()
ROUTES = (
    "accepted",
    "untouched",
    "unmatched",
    "incomplete",
    "blocked",
    "no_time",
    "outdated",
)


def normalize_name(name):
    """Trim and lowercase a name for comparison."""
    return (name or "").strip(" \t\n\v\f\r").lower()


def edit_distance(source, target):
    """Return the Levenshtein distance between two strings."""
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def _find_header_column(header, *aliases):
    return next((column for column, text in header.items() if text in aliases), None)


def _sort_by_submission_order(rows):
    return sorted(
        rows, key=itemgetter("submitted_at", "file_id", "sheet_no", "sheet_row")
    )


class ReferenceJobs:
    """Compute expected rows for one input folder. Methods are named after the jobs they mirror."""

    def __init__(self, folder, master=None):
        self.folder = folder
        self.master = [
            {
                name: value if name in NON_STRING_COLUMNS else value or ""
                for name, value in row.items()
            }
            for row in (
                read_rows(folder, "master_dictionary") if master is None else master
            )
        ]
        self.files = {
            row["download_url"]: row["file_bytes"]
            for row in read_rows(folder, "downloaded_files")
        }
        self.lists = read_rows(folder, "lookup_lists")

    @cached_property
    def _sheets(self):
        """Entries by download URL, for each file that matches the data dictionary template."""
        entries_by_url = {}
        for url, content in self.files.items():
            rows = dict(read_workbook(content) or ()).get("DataDictionary", {})
            header = rows.get(5, {})
            name_col, definition_col = _find_header_column(
                header, "Field Name"
            ), _find_header_column(header, "Definition")
            if (
                url.lower().endswith(".xlsx")
                and len(header) >= 4
                and name_col
                and definition_col
            ):
                entries_by_url[url] = [
                    {
                        "download_url": url,
                        "sheet_row": row_no,
                        "field_name": row.get(name_col, ""),
                        "field_definition": row.get(definition_col, ""),
                    }
                    for row_no, row in sorted(rows.items())
                    if row_no > 5 and (name_col in row or definition_col in row)
                ]
        return entries_by_url

    @cached_property
    def _global_names(self):
        global_rows = [row for row in self.lists if row["list_name"] == "global_fields"]
        return {
            normalize_name(row[n])
            for row in global_rows
            for n in ("lookup_key", "lookup_value")
        } - {""}

    def _local(self, rows):
        return [
            row
            for row in rows
            if normalize_name(row["field_name"]) not in self._global_names
        ]

    def _fields(self, dataset_id):
        return [row for row in self.master if row["datasetid"] == dataset_id]

    @staticmethod
    def _matches(row, candidates):
        name = normalize_name(row["field_name"])
        return [
            other
            for other in candidates
            if name and normalize_name(other["field_name"]) == name
        ]

    @cached_property
    def _usable(self):
        """An ``(attachment, dataset fields, sheet entries)`` tuple per valid xlsx attachment."""
        return [
            (
                attachment,
                self._fields(attachment["datasetid"]),
                self._sheets[attachment["attachment_url"]],
            )
            for attachment in self.classify_attachments()
            if attachment["file_kind"] == "xlsx"
        ]

    def _entries(self, dataset_id):
        sheets = [
            entries
            for attachment, _, entries in self._usable
            if attachment["datasetid"] == dataset_id
        ]
        return sorted(sum(sheets, []), key=itemgetter("download_url", "sheet_row"))

    def _attached_definition(self, field):
        matches = self._matches(field, self._entries(field["datasetid"]))
        return next(
            (e["field_definition"] for e in reversed(matches) if e["field_definition"]),
            "",
        )

    def read_dictionary_sheets(self):
        return [entry for entries in self._sheets.values() for entry in entries]

    def classify_attachments(self):
        counts = Counter(
            tuple(row[name] for name in ATTACHMENT_COLUMNS)
            for row in self.master
            if row["data_dictionary_attached"] and row["datasetid"] != "#N/A"
        )
        for attachment, count in counts.items():
            url = attachment[-1]
            name = (url.split("&filename=") + [""])[1]
            kind = "pdf" if name.lower().endswith(".pdf") else "other"
            if name.lower().endswith(".xlsx") and url in self._sheets:
                kind = "xlsx"
            metadata = {"field_count": count, "file_name": name, "file_kind": kind}
            yield dict(zip(ATTACHMENT_COLUMNS, attachment)) | metadata

    def _gaps(self, fields, entries):
        for field in self._local(fields):
            matches = self._matches(field, entries)
            row = field | {
                "field_name": normalize_name(field["field_name"]),
                "in_sheet": bool(matches),
            }
            yield from (
                [row for e in matches if not e["field_definition"]]
                if matches
                else [row]
            )

    def _extras(self, fields, entries):
        return [
            entry for entry in self._local(entries) if not self._matches(entry, fields)
        ]

    def fields_only_in_master(self):
        return [
            row
            for _, fields, entries in self._usable
            for row in self._gaps(fields, entries)
        ]

    def fields_only_in_attachment(self):
        for attachment, fields, entries in self._usable:
            for entry in self._extras(fields, entries):
                yield attachment | entry | {
                    "field_name": normalize_name(entry["field_name"])
                }

    def attachment_match_report(self):
        for attachment, fields, entries in self._usable:
            yield attachment | {
                "matched_cnt": sum(
                    len(self._matches(field, entries)) for field in fields
                ),
                "only_in_master": len(list(self._gaps(fields, entries))),
                "only_in_attached": len(self._extras(fields, entries)),
                "tot_fields_in_master": len(self._local(fields)),
                "tot_fields_in_attch": len(self._local(entries)),
            }

    def attachment_near_matches(self):
        for field in self.master:
            name, entries = normalize_name(field["field_name"]), self._entries(
                field["datasetid"]
            )
            if not name or self._matches(field, entries):
                continue
            candidates = [
                {
                    "field_name": name,
                    "sheet_name": normalize_name(entry["field_name"]),
                    "edit_distance": edit_distance(
                        name, normalize_name(entry["field_name"])
                    ),
                    "field_definition": entry["field_definition"],
                }
                for entry in entries
                if entry["field_definition"]
                and normalize_name(entry["field_name"])
                and not self._matches(entry, self._fields(field["datasetid"]))
            ]
            best_match = min(
                candidates,
                key=lambda candidate: candidate["edit_distance"],
                default=None,
            )
            if best_match and best_match["edit_distance"] <= 2:
                yield field | best_match

    def overlooked_dictionaries(self):
        known_attachments = {
            (row["datasetid"], row["attachment_url"])
            for row in self.classify_attachments()
        }
        files = run_sql(self.folder, harvest_sql.ATTACHED_FILES).to_pylist()
        for dataset_id, dataset_name, url in {
            (row["dataset_id"], row["dataset_name"], row["attachment_url"])
            for row in files
        }:
            entries = [
                entry
                for entry in self._sheets.get(url, ())
                if entry["field_definition"]
            ]
            fields = [
                field
                for field in self._fields(dataset_id)
                if self._matches(field, entries)
            ]
            if fields and (dataset_id, url) not in known_attachments:
                yield dict(zip(ATTACHMENT_COLUMNS, (dataset_id, dataset_name, url))) | {
                    "named_as_dictionary": any(
                        row["data_dictionary_attached"]
                        for row in files
                        if row["attachment_url"] == url
                    ),
                    "matched_fields": len(fields),
                    "undefined_fields": sum(
                        not (field["global_field"] or field["field_definition"])
                        for field in fields
                    ),
                }

    def attachment_patch(self):
        return [
            new
            for old, new in zip(self.master, self.reconcile_attachments())
            if new != old
        ]

    def reconcile_attachments(self):
        for field in self.master:
            definition = self._attached_definition(field)
            updates = {
                "field_definition": definition,
                "status": "Complete",
                "date_last_changed": RUN_TIME,
            }
            yield (
                field | updates
                if definition and field["status"] != "Complete"
                else field
            )

    @cached_property
    def _uploads(self):
        """Latest submission time and non-summary ``(sheet number, rows)`` pairs, by file ID."""
        timestamps_by_file = {}
        for row in run_sql(self.folder, submissions_sql.UPLOADED_FILES).to_pylist():
            timestamps_by_file.setdefault(row["file_id"], []).extend(
                filter(None, [row["submitted_at"]])
            )
        return {
            file_id: (
                max(timestamps, default=None),
                [
                    (sheet_no, rows)
                    for sheet_no, (name, rows) in enumerate(
                        read_workbook(self.files.get(upload_url(file_id))) or (), 1
                    )
                    if name != "Dataset Summary"
                ],
            )
            for file_id, timestamps in timestamps_by_file.items()
        }

    def read_steward_workbooks(self):
        for file_id, (submitted_at, sheets) in self._uploads.items():
            for sheet_no, rows in sheets:
                columns = {
                    name: _find_header_column(rows.get(1, {}), name, display_name)
                    for name, display_name in zip(UPLOAD_HEADER, DISPLAY_HEADER)
                }
                for row_no, row in sorted(rows.items()):
                    values = {name: row.get(column) for name, column in columns.items()}
                    if columns["columnid"] and row_no > 1 and any(values.values()):
                        source = {
                            "file_id": file_id,
                            "sheet_no": sheet_no,
                            "sheet_row": row_no,
                        }
                        yield source | {"submitted_at": submitted_at} | values

    @staticmethod
    def _route(row, field):
        def truncate_to_minute(timestamp):
            return timestamp.replace(second=0, microsecond=0)

        if not any(row[name] for name in ANSWER_COLUMNS):
            return "untouched"
        if not field:
            required = (
                "columnid",
                "dataset_name",
                "field_name",
                "field_type",
                "field_definition",
            )
            return "unmatched" if all(row[name] for name in required) else "incomplete"
        if field["status"] in ("Complete", "Do Not Process"):
            return "blocked"
        if not row["submitted_at"]:
            return "no_time"
        is_submitted = field["status"] in (
            "Submitted by Steward",
            "Submitted by Coordinator",
        )
        last_changed = field["date_last_changed"]
        if (
            is_submitted
            and last_changed
            and truncate_to_minute(row["submitted_at"])
            <= truncate_to_minute(last_changed)
        ):
            return "outdated"
        return "accepted"

    def route_submissions(self):
        editable_fields = {
            row["columnid"]: row
            for row in self.master
            if row["do_not_process"] is row["global_field"] is False
            and row["datasetid"] != "#N/A"
        }
        for row in self.read_steward_workbooks():
            yield row | {
                "route": self._route(row, editable_fields.get(row["columnid"]))
            }

    def upload_receipts(self):
        route_counts = Counter(
            (row["file_id"], row["route"]) for row in self.route_submissions()
        )
        for file_id, (submitted_at, sheets) in self._uploads.items():
            sheets_read = sum(
                bool(_find_header_column(r.get(1, {}), "columnid", "columnID"))
                for _, r in sheets
            )
            row_counts = {
                f"{route}_rows": route_counts[file_id, route] for route in ROUTES
            }
            sheet_counts = {
                "sheets_read": sheets_read,
                "sheets_skipped": len(sheets) - sheets_read,
            }
            yield {
                "file_id": file_id,
                "submitted_at": submitted_at,
            } | sheet_counts | row_counts

    def validate_submitted_values(self):
        valid_types = {
            row["lookup_key"] for row in self.lists if row["list_name"] == "field_types"
        }
        seen = set()
        for row in self.read_steward_workbooks():
            key = row["columnid"]
            field_type = row["field_type"]
            flag = row["field_type_flag"]
            checks = [
                ("missing_id", key, key is None),
                ("repeated_id", key, key and (row["file_id"], key) in seen),
                ("bad_type", field_type, field_type and field_type not in valid_types),
                ("bad_flag", flag, flag and flag not in ("Category", "Unique")),
            ]
            seen.add((row["file_id"], key))
            yield from (
                row | {"problem": p, "bad_value": v}
                for p, v, failed in checks
                if failed
            )

    def edited_fields(self):
        """Apply accepted submissions in order and return the edited fields by ``columnid``."""
        fields = {row["columnid"]: row for row in self.master}
        edited = {}
        accepted = [
            row for row in self.route_submissions() if row["route"] == "accepted"
        ]
        for row in _sort_by_submission_order(accepted):
            field = edited.setdefault(row["columnid"], dict(fields[row["columnid"]]))
            field |= {name: row[name] for name in ANSWER_COLUMNS if row[name]}
            field |= {
                "status": "Submitted by Steward",
                "date_last_changed": row["submitted_at"],
            }
            if row["field_definition"]:
                field["field_documented"] = True
        return edited

    def submission_patch(self):
        patches = {}
        null_defaults = dict.fromkeys((*ANSWER_COLUMNS, "field_documented"))
        accepted = [
            row for row in self.route_submissions() if row["route"] == "accepted"
        ]
        for row in _sort_by_submission_order(accepted):
            patch = patches.setdefault(
                row["columnid"], null_defaults | {"columnid": row["columnid"]}
            )
            patch |= {name: row[name] for name in ANSWER_COLUMNS if row[name]}
            patch |= {
                "status": "Submitted by Steward",
                "date_last_changed": row["submitted_at"],
            }
            patch["field_documented"] = True if patch["field_definition"] else None
        return list(patches.values())

    def ingest_submissions(self):
        edited = self.edited_fields()
        return [edited.get(row["columnid"], row) for row in self.master]

    def definition_conflicts(self):
        asset_fields = sorted(
            read_rows(self.folder, "asset_fields"), key=lambda row: row["row_no"]
        )
        portal_defs = {
            r["columnid"]: r["field_description"]
            for r in asset_fields
            if r["field_description"]
        }
        submissions = _sort_by_submission_order(
            r for r in self.read_steward_workbooks() if r["submitted_at"]
        )
        submitted_defs = {
            r["columnid"]: r["field_definition"]
            for r in submissions
            if r["field_definition"]
        }
        for field in self.master:
            definitions = {
                "portal_definition": portal_defs.get(field["columnid"], ""),
                "attachment_definition": self._attached_definition(field),
                "submitted_definition": submitted_defs.get(field["columnid"], ""),
            }
            variants = {
                b" ".join(text.lower().encode().split())
                for text in definitions.values()
            } - {b""}
            if len(variants) > 1:
                yield field | definitions | {"variant_count": len(variants)}
