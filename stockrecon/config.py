"""Parameters of the reconciliation jobs.

Every job takes its parameters as frozen dataclasses, so a run is fully described by
the values passed in. The defaults reproduce the production configuration of the
stock reconciliation between the ERP and the warehouse management system (WMS).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Characters that count as white space when cleaning text: every code point for which
# Python's ``str.isspace`` is true (tab, line breaks, no-break space, ideographic space...).
# Built from the rule rather than listed, so it matches the cleaning of the source tools.
WHITESPACE: str = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Values that mean "no value" in a cleaned lot or WMS alias. Compared case-sensitively.
MISSING_TOKENS: tuple[str, ...] = ("", "None", "nan", "NaN", "N/A")

# Text that a missing (NULL) source value reads as once cleaned.
NULL_TEXT = "None"

# WMS quality code -> stock category. Exact, case-sensitive lookup.
QUALITY_CATEGORIES: dict[str, str] = {
    "STD": "STOCK",
    "CAT": "NDISP",
    "QUA": "NDISP",
    "REC": "NDISP",
    "RET": "NDISP",
    "BLO": "DES",
    "DES": "DES",
    "DEF": "DEF",
}
UNMAPPED_WMS_CATEGORY = "UNMAPPED_REFLEX"
UNMAPPED_ERP_CATEGORY = "UNMAPPED_ERP"

# ERP depots left out of the ERP extract (external depots).
EXTERNAL_DEPOTS: tuple[str, ...] = ("300", "301", "302")
# Every physical depot an audit spreads into columns.
ALL_DEPOTS: tuple[str, ...] = ("100", "150", "200", "300", "301", "302", "400")
# Depots the default reconciliation compares.
COMPARED_DEPOTS: tuple[str, ...] = ("100", "150", "400")
# Depots the correction run compares (depot 200 holds the blocked and defective stock).
CORRECTION_DEPOTS: tuple[str, ...] = ("100", "150", "200", "400")

# The satellite depot flagged as ``is_sms`` and the depot whose purchase orders mark lots.
SATELLITE_DEPOTS: tuple[str, ...] = ("400",)
PO_DEPOT = 150

# Alias rows that carry the code the WMS knows an item by.
WMS_ALIAS_TYPE = 3
WMS_ALIAS_QUALIFIER = "WMS"

# WMS extract filters: own stock activity and counted stock types.
WMS_ACTIVITY = "WLF"
WMS_STOCK_TYPES: tuple[str, ...] = ("020", "200")

# Returned goods, left out by the audits.
WMS_RETURN_QUALITY = "RET"
ERP_RETURN_CATEGORY = "RETOUR"

RESIDUAL_WITH_LOT = "NO_MATCH_WITH_LOT"
RESIDUAL_NO_LOT = "NO_MATCH_NO_LOT"


@dataclass(frozen=True)
class LocationRule:
    """ERP rows of one of ``depots`` whose location equals ``location`` get ``category``."""

    depots: tuple[str, ...]
    location: str
    category: str


# Location rules of the configuration, in order; the first rule met wins.
LOCATION_RULES: tuple[LocationRule, ...] = (
    LocationRule(("100", "150", "400"), "STOCK", "STOCK"),
    LocationRule(("100", "400"), "NDISP", "NDISP"),
    LocationRule(("100", "400"), "REJET", "REJET"),
    LocationRule(("200",), "DEF", "DEF"),
    LocationRule(("200",), "DES", "DES"),
)


@dataclass(frozen=True)
class Flow:
    """One reconciliation flow.

    ``lot_mode`` is ``"with_lot"`` or ``"no_lot"`` and selects the rows of both sides.
    When ``sum_wms`` is true the WMS rows are summed by ``wms_keys``; a column that is not
    a key (quality, and lot when it is not a key) then becomes NULL. The ERP rows are
    summed per ``erp_keys`` and spread over one column per depot, then joined on
    ``join_keys`` (``lot`` compares NULL-safe, every other key as SQL equality).
    """

    name: str
    lot_mode: str
    sum_wms: bool
    wms_keys: tuple[str, ...]
    erp_keys: tuple[str, ...]
    join_keys: tuple[str, ...]


WITH_LOT_FLOW = Flow(
    name="with_lot",
    lot_mode="with_lot",
    sum_wms=False,
    wms_keys=("sku", "category", "lot"),
    erp_keys=("category", "lot", "item_type", "sku"),
    join_keys=("category", "lot", "sku"),
)
NO_LOT_FLOW = Flow(
    name="no_lot",
    lot_mode="no_lot",
    sum_wms=True,
    wms_keys=("category", "sku"),
    erp_keys=("category", "item_type", "sku"),
    join_keys=("sku", "category"),
)
SUMMED_LOT_FLOW = Flow(
    name="with_lot_summed",
    lot_mode="with_lot",
    sum_wms=True,
    wms_keys=("sku", "lot", "category"),
    erp_keys=("category", "lot", "item_type", "sku"),
    join_keys=("category", "lot", "sku"),
)


@dataclass(frozen=True)
class Profile:
    """Depots compared and the flows that build the reconciliation."""

    depots: tuple[str, ...] = COMPARED_DEPOTS
    flows: tuple[Flow, ...] = (WITH_LOT_FLOW, NO_LOT_FLOW)


# Matches the production run: WMS lines with a lot are compared one by one.
DEFAULT_PROFILE = Profile()
# Adds depot 200 and sums WMS lines per key first, so no ERP stock counts twice.
CORRECTION_PROFILE = Profile(depots=CORRECTION_DEPOTS, flows=(SUMMED_LOT_FLOW, NO_LOT_FLOW))
# The default flows with depot 200 added, as the unused withdrawal code expects.
AS_CODED_PROFILE = Profile(depots=CORRECTION_DEPOTS, flows=(WITH_LOT_FLOW, NO_LOT_FLOW))


@dataclass(frozen=True)
class Route:
    """Withdraw the surplus of rows of ``categories`` (and ``item_types``, None for any)
    from ``depots``, in order."""

    categories: tuple[str, ...]
    item_types: tuple[str, ...] | None
    depots: tuple[str, ...]


# Withdrawal routing: available and unavailable stock of type A01 is taken from depot
# 100, then 150; of type A06 from depot 400; blocked and defective stock from depot 200.
WITHDRAWAL_ROUTES: tuple[Route, ...] = (
    Route(("STOCK", "NDISP"), ("A01",), ("100", "150")),
    Route(("STOCK", "NDISP"), ("A06",), ("400",)),
    Route(("DES", "DEF"), None, ("200",)),
)


@dataclass(frozen=True)
class ExportFormat:
    """Constant fields of an ERP stock update line."""

    company: int = 100  # CONO
    status: int = 2  # STAG
    remark: str = "ECART"  # BREM
    reason: str = "X01"  # RSCD


DEFAULT_EXPORT = ExportFormat()


@dataclass(frozen=True)
class Cleaning:
    """How source text is cleaned.

    ``null_as_text`` reproduces the production behaviour where a missing value reads
    ``"None"``; turning it off keeps real NULLs.
    """

    null_as_text: bool = True
    whitespace: str = field(default=WHITESPACE)
    tokens: tuple[str, ...] = MISSING_TOKENS


DEFAULT_CLEANING = Cleaning()
NULL_AWARE_CLEANING = Cleaning(null_as_text=False)


def flow_from_spec(spec: dict) -> Flow:
    """A :class:`Flow` from a configuration mapping with the keys ``name``, ``lot_mode``,
    ``sum_wms`` (optional, false), ``wms_keys`` (needed when summing), ``erp_keys`` and
    ``join_keys``. Unknown keys or lot modes are rejected."""
    allowed = {"name", "lot_mode", "sum_wms", "wms_keys", "erp_keys", "join_keys"}
    unknown = set(spec) - allowed
    if unknown:
        raise ValueError(f"unknown flow settings: {sorted(unknown)}")
    if spec.get("lot_mode") not in ("with_lot", "no_lot"):
        raise ValueError(f"a flow compares rows 'with_lot' or 'no_lot', not {spec.get('lot_mode')!r}")
    sum_wms = bool(spec.get("sum_wms", False))
    if sum_wms and not spec.get("wms_keys"):
        raise ValueError("a summed flow needs wms_keys")
    return Flow(name=str(spec.get("name", spec["lot_mode"])), lot_mode=spec["lot_mode"],
                sum_wms=sum_wms, wms_keys=tuple(spec.get("wms_keys", ())),
                erp_keys=tuple(spec["erp_keys"]), join_keys=tuple(spec["join_keys"]))


def profile_from_spec(depots: list[str] | tuple[str, ...], flows: list[dict]) -> Profile:
    """A :class:`Profile` from a depot list and flow mappings."""
    return Profile(depots=tuple(str(d) for d in depots),
                   flows=tuple(flow_from_spec(f) for f in flows))
