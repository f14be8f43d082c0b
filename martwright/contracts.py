"""Declarative table contracts: columns, declared types, keys and quality rules.

A contract drives every generic step: conforming a drop to its columns,
checking it, normalising text, typing it and keeping the latest row per key.
The six retail tables are declared below; ``contracts_from_rules`` reads the
same information from a JSON rule document.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from martwright.functions.parse import DEFAULT_DATE_FORMATS

# Named formats a rule may refer to; any other format text is used as the regex itself.
GLOBAL_FORMATS: dict[str, str] = {
    "email": r"^[^@\s]+@[^@\s]+$",
    "phone_global": r"^[0-9+() .x-]+$",
}

TIMESTAMP_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


@dataclass(frozen=True)
class Field:
    """One contract column.

    ``type`` is one of ``string``, ``bigint``, ``int``, ``decimal(p,s)``,
    ``date`` or ``timestamp``.  ``header`` is the column name in the drop
    (defaults to ``name``).  The rule attributes are advisory checks.
    """

    name: str
    type: str = "string"
    header: str | None = None
    required: bool = False
    unique: bool = False
    allowed: tuple[str, ...] | None = None
    format: str | None = None
    min: Decimal | None = None
    max: Decimal | None = None

    @property
    def source(self) -> str:
        return self.header or self.name


@dataclass(frozen=True)
class TableContract:
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    role: str = "dimension"
    file_prefix: str | None = None
    date_formats: tuple[str, ...] = DEFAULT_DATE_FORMATS
    formats: Mapping[str, str] = field(default_factory=lambda: dict(GLOBAL_FORMATS))

    @property
    def prefix(self) -> str:
        return self.file_prefix or self.name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


def _dec(v: Any) -> Decimal | None:
    return None if v is None else Decimal(str(v))


D0, D1 = Decimal(0), Decimal(1)

TRANSACTIONS = TableContract(
    name="transactions", role="fact", key=("trn_invc_id", "trn_line"),
    fields=(
        Field("trn_invc_id", required=True),
        Field("trn_line", "int", required=True),
        Field("cstmr_id", "bigint", required=True),
        Field("trn_prd_id", "bigint", required=True),
        Field("trn_size"),
        Field("trn_clr"),
        Field("trn_unit_prc", "decimal(10,2)", required=True),
        Field("trn_qty", "int", required=True),
        Field("trn_date", "timestamp", required=True, format=TIMESTAMP_FORMAT),
        Field("trn_dscnt", "decimal(3,2)", required=True, min=D0, max=D1),
        Field("trn_line_ttl", "decimal(10,2)"),
        Field("str_id", "bigint"),
        Field("emply_id", "bigint"),
        Field("trn_crncy"),
        Field("trn_crncy_sbl"),
        Field("trn_sku"),
        Field("trn_type", allowed=("Sale", "Return")),
        Field("trn_pymnt_mthd"),
        Field("trn_invc_ttl", "decimal(10,2)"),
    ),
)

CUSTOMERS = TableContract(
    name="customers", key=("cstmr_id",),
    fields=(
        Field("cstmr_id", "bigint", required=True, unique=True),
        Field("cstmr_name", required=True),
        Field("cstmr_email", required=True, format="email"),
        Field("cstmr_tel", format="phone_global"),
        Field("cstmr_city"),
        Field("cstmr_cntry"),
        Field("cstmr_gender", allowed=("M", "F")),
        Field("cstmr_birthdate", "date"),
        Field("cstmr_job_title"),
    ),
)

PRODUCTS = TableContract(
    name="products", key=("prd_id",),
    fields=(
        Field("prd_id", "bigint", required=True, unique=True),
        Field("prd_ctgry", required=True),
        Field("prd_sub_ctgry", required=True),
        Field("prd_desc_pt"),
        Field("prd_desc_de"),
        Field("prd_desc_fr"),
        Field("prd_desc_es"),
        Field("prd_desc_en"),
        Field("prd_desc_zh"),
        Field("prd_color"),
        Field("prd_sizes"),
        Field("prd_cost", "decimal(10,2)", required=True, min=D0),
    ),
)

STORES = TableContract(
    name="stores", key=("str_id",),
    fields=(
        Field("str_id", "bigint", required=True, unique=True),
        Field("str_cntry"),
        Field("str_city"),
        Field("str_name"),
        Field("str_emply_num", "int", min=D0),
        Field("str_zip_cd"),
        Field("str_lat", "decimal(9,6)", required=True, min=Decimal(-90), max=Decimal(90)),
        Field("str_lon", "decimal(9,6)", required=True, min=Decimal(-180), max=Decimal(180)),
    ),
)

EMPLOYEES = TableContract(
    name="employees", key=("emply_id",),
    fields=(
        Field("emply_id", "bigint", required=True, unique=True),
        Field("str_id", "bigint"),
        Field("emply_name"),
        Field("emply_pstn"),
    ),
)

DISCOUNTS = TableContract(
    name="discounts",
    fields=(
        Field("dscnt_start_date", "date", required=True),
        Field("dscnt_end_date", "date"),
        Field("dscnt_value", "decimal(3,2)", required=True, min=D0, max=D1),
        Field("dscnt_desc"),
        Field("dscnt_ctgry"),
        Field("dscnt_sub_ctgry"),
    ),
)

RETAIL = {c.name: c for c in (TRANSACTIONS, CUSTOMERS, PRODUCTS, STORES, EMPLOYEES, DISCOUNTS)}

# Raw drop table holding each contract's files.
RAW_TABLE = {name: f"raw_{name}" for name in RETAIL}

_RULE_TYPES = {"string": "string", "int": "bigint", "float": "decimal(28,10)",
               "date": "date", "datetime": "timestamp"}


def contracts_from_rules(doc: Mapping[str, Any]) -> dict[str, TableContract]:
    """Build contracts from a rule document.

    The document has ``global_formats`` (name to regex), ``date_formats``
    (ordered patterns) and ``tables``, each with ``file_name``,
    ``table_name``, ``primary_key`` and ``fields`` mapping a field name to
    ``column_name`` (its header), ``type`` and the rule keys ``not_null``,
    ``unique``, ``allowed_values``, ``format``, ``min`` and ``max``.
    """
    formats = {**GLOBAL_FORMATS, **doc.get("global_formats", {})}
    date_formats = tuple(doc.get("date_formats") or DEFAULT_DATE_FORMATS)
    out: dict[str, TableContract] = {}
    for t in doc.get("tables", []):
        fields = []
        for name, spec in t.get("fields", {}).items():
            allowed = spec.get("allowed_values")
            fields.append(Field(
                name=name,
                type=_RULE_TYPES.get(spec.get("type", "string"), spec.get("type", "string")),
                header=spec.get("column_name"),
                required=bool(spec.get("not_null", False)),
                unique=bool(spec.get("unique", False)),
                allowed=tuple(allowed) if allowed is not None else None,
                format=spec.get("format"),
                min=_dec(spec.get("min")),
                max=_dec(spec.get("max")),
            ))
        out[t["table_name"]] = TableContract(
            name=t["table_name"], fields=tuple(fields), key=tuple(t.get("primary_key") or ()),
            file_prefix=t.get("file_name"), date_formats=date_formats, formats=formats,
        )
    return out
