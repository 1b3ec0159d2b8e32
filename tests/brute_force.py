"""Single-machine reference implementations of queries SQL cannot express. They use no library code."""

import hashlib
import io
import json
import math
import re
import unicodedata
import zipfile
from collections import defaultdict
from datetime import timedelta
from functools import cached_property, partial
from operator import itemgetter

from pandas._libs.parsers import STR_NA_VALUES

from tests.support import load

REQUIRED_COLUMNS = {
    "ANO_FABRICACAO_VEICULO_CRV": "ano_fabricacao",
    "MARCA_MODELO": "marca_modelo",
    "MUNICIPIO": "municipio",
    "QTD_VEICULOS": "quantidade_veiculos",
    "UF": "uf",
}


def standardize(text):
    if text is None:
        return "NAN"
    decomposed = unicodedata.normalize("NFKD", text.strip().upper())
    return "".join(char for char in decomposed if unicodedata.combining(char) == 0)


def repair(text):
    try:
        return text and text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return text


def number(text):
    text = standardize(text)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?", text, re.ASCII):
        return float(text) if math.isfinite(float(text)) else None
    return None


def maker(text, rules):
    """Classify standardised text by the highest-order matching (order, pattern, maker) rule."""
    matches = [
        rule
        for rule in rules
        if rule[1] is not None and re.search(rf"\b{rule[1]}\b", text)
    ]
    return max(matches)[2] if matches else None


def derive_model(text, maker_name):
    remainder = "".join(re.split(rf"\b{re.escape(maker_name)}\b", text))
    return " ".join(remainder.replace("/", " ").split())


def parse_csv(text):
    """Parse semicolon-delimited CSV one character at a time. Return None if empty or malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    for char in text + "\n":
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                field += char
        elif char == '"' and state in ("start", "closed"):
            field += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ";":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char in "\r\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        else:
            field, state = field + char, "plain"
    if state == "quoted" or not records or max(map(len, records)) > len(records[0]):
        return None
    header, *data = records
    padded = [record + [""] * (len(header) - len(record)) for record in data]
    return [
        header,
        *([None if cell in STR_NA_VALUES else cell for cell in row] for row in padded),
    ]


def to_year_month(timestamp):
    return timestamp.year * 100 + timestamp.month


class ParsedFile:
    """The parsed content and metadata of one ``landed_files`` row."""

    def __init__(self, row):
        self.id = row["file_id"]
        self.dataset = row["dataset"]
        self.url = row["url"]
        self.landed_at = row["landed_at"]
        self.md5 = hashlib.md5(row["content"]).hexdigest()
        self.zipped = row["format"].lower() == "zip"
        self.member = None
        content = row["content"]
        if self.zipped:
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                self.member, content = archive.filelist[0].filename, archive.read(
                    archive.filelist[0]
                )
            except (zipfile.BadZipFile, IndexError):
                content = b""
        self.records = parse_csv(content.decode("latin-1")) or []
        self.data = [[repair(cell) for cell in record] for record in self.records[1:]]
        self.headers = [repair(name) for record in self.records[:1] for name in record]
        self.bronze = [
            "_".join(name.strip().lower().split(" ")) for name in self.headers
        ]
        normalized = [standardize(name).replace(".", "") for name in self.bronze]
        self.silver = [REQUIRED_COLUMNS.get(name, name) for name in normalized]
        self.filled = [
            sum(row[i] is not None for row in self.data) for i in range(len(normalized))
        ]
        self.used = {}
        for position, name in enumerate(self.silver):
            if name in REQUIRED_COLUMNS.values() and self.filled[position]:
                self.used.setdefault(name, position)
        self.missing = [
            name for name in REQUIRED_COLUMNS.values() if name not in self.used
        ]


class InputTables:
    """The input tables of one folder, loaded into memory."""

    def __init__(self, folder):
        self.folder = folder
        self.rules = [tuple(rule.values()) for rule in load(folder, "dim_montadoras")]
        active = [row for row in load(folder, "dim_uf") if row["ativo"]]
        self.states = {row["uf_original"]: row["uf_canonica"] for row in active}

    @cached_property
    def files(self):
        """The parsed files, ordered by landing time and id."""
        files = map(ParsedFile, load(self.folder, "landed_files"))
        return sorted(files, key=lambda file: (file.landed_at, file.id))

    @cached_property
    def stored(self):
        """Vehicle totals by dataset, snapshot month and state."""
        totals = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
        for row in load(self.folder, "fleet_snapshots"):
            totals[row["dataset"]][row["snapshot"]][row["uf"]] += (
                row["quantidade_veiculos"] or 0
            )
        return totals

    def silver(self, file, month):
        rows = []
        for record in [] if file.missing else file.data:
            fields = {name: record[position] for name, position in file.used.items()}
            text = standardize(fields["marca_modelo"])
            year = number(fields["ano_fabricacao"])
            maker_name = maker(text, self.rules)
            if maker_name is not None and any(value is not None for value in record):
                location = self.states.get(standardize(fields["uf"])), standardize(
                    fields["municipio"]
                )
                age = None if year is None else month // 100 - year
                count = number(fields["quantidade_veiculos"])
                rows.append(
                    (
                        *location,
                        maker_name,
                        derive_model(text, maker_name),
                        year,
                        count,
                        age,
                    )
                )
        return rows

    def verdict(self, file):
        if not file.records:
            return "unreadable"
        if file.missing:
            return "missing_columns"
        return "ok" if self.silver(file, 0) else "no_rows"

    def last_hashes(self):
        ledger = sorted(
            load(self.folder, "hash_ledger"), key=itemgetter("saved_at", "run_id")
        )
        return {row["dataset"]: row["md5"].strip() for row in ledger}

    def responses(self):
        sort_key = itemgetter("fetched_at", "response_id")
        return sorted(load(self.folder, "catalog_responses"), key=sort_key)

    def take_in(self, response, last_hash, select_files):
        """Return the Bronze ingestion status, URL, table name and file for a catalog response."""
        dataset = response["dataset"]
        resources = parse_usable_resources(response["body"])
        if not resources:
            return (
                "catalog_error" if resources is None else "no_resource",
                None,
                None,
                None,
            )
        latest = sorted(
            resources, key=lambda item: item.get("created") or "", reverse=True
        )[0]
        name = latest.get("name") or ""
        name = re.sub(r"[ /\\]", "_", name.lower()) if name.strip(".") else dataset
        landed_files = [
            f for f in self.files if (f.dataset, f.url) == (dataset, latest["url"])
        ]
        file = next(select_files(landed_files), None)
        if file is None:
            status = "not_landed"
        elif file.md5 == last_hash:
            status = "unchanged"
        else:
            status = "ingested" if file.records else "unreadable"
        return status, latest["url"], name, file

    def intake(self):
        """Yield each dataset with its latest poll's month, Bronze status, URL, table name and file."""
        hashes = self.last_hashes()
        for dataset, response in {
            row["dataset"]: row for row in self.responses()
        }.items():
            ingestion = self.take_in(response, hashes.get(dataset), reversed)
            yield dataset, to_year_month(response["fetched_at"]), *ingestion

    def refresh(self, history, month, status, name, file):
        """Return a run's status and metrics, and add its month to ``history`` if it is new."""
        if status == "ingested":
            status = "snapshot_exists" if month in history else self.verdict(file)
        if status != "ok":
            return status, *[None] * 7
        silver_rows = self.silver(file, month)
        totals = defaultdict(float)
        for state, *_, count, _ in silver_rows:
            totals[state] += count or 0
        previous = max(
            (snapshot for snapshot in history if snapshot < month), default=None
        )
        net_change = (
            previous
            and sum(totals[uf] - history[previous][uf] for uf in totals if uf) + 0.0
        )
        history[month] = totals
        metrics = (
            6 if previous else 5,
            len(silver_rows),
            sum(totals.values()),
            net_change,
        )
        return "refreshed", name, file.md5, previous, *metrics

    def manifest(self):
        return [
            (
                dataset,
                month,
                *self.refresh(dict(self.stored[dataset]), month, status, name, file),
            )
            for dataset, month, status, _, name, file in self.intake()
        ]

    def replay(self):
        """Replay all polls in order, using the month before each poll as its snapshot month."""
        hashes = self.last_hashes()
        histories = {}
        rows = []
        for response in self.responses():
            dataset, polled_at = response["dataset"], response["fetched_at"]
            month = to_year_month(polled_at.replace(day=1) - timedelta(days=1))
            landed_since_poll = partial(
                filter, lambda file, cutoff=polled_at: file.landed_at >= cutoff
            )
            status, _, name, file = self.take_in(
                response, hashes.get(dataset), landed_since_poll
            )
            history = histories.setdefault(dataset, dict(self.stored[dataset]))
            outcome = self.refresh(history, month, status, name, file)
            if outcome[0] == "refreshed":
                hashes[dataset] = file.md5
            rows.append(
                (response["response_id"], dataset, month, file and file.id, *outcome)
            )
        return rows


def parse_usable_resources(body):
    """Return the resources with a URL and format, or None for a failed or malformed response."""
    try:
        document = json.loads(body)
        resources = document["result"]["resources"]
        if document["success"] is not True or not isinstance(resources, list):
            return None
    except (ValueError, TypeError, KeyError):
        return None
    objects = [item for item in resources if isinstance(item, dict)]
    return [
        item for item in objects if all(item.get(field) for field in ("url", "format"))
    ]
