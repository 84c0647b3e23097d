"""Linked rows worked out by dictionaries, one row at a time, to check the joins."""

from __future__ import annotations

import collections

import pyarrow as pa

from entitymerge.operators.linkage import CANDIDATE_COLUMNS

#: Columns that do not simply carry their source's column name after ``gg_``, ``fb_`` or ``wb_``.
RENAMED = {
    "domain": ("gg.domain", "fb.domain", "wb.root_domain"),
    "country_name": ("gg.country_name", "fb.country_name", "wb.main_country"),
    "country_code": ("gg.country_code", "fb.country_code"),
    "city": ("gg.city", "fb.city", "wb.main_city"),
    "wb_city": ("wb.main_city",),
    "wb_category": ("wb.s_category",),
    "wb_name": ("wb.legal_name",),
    "region_code": ("fb.region_code",),
    "zip_code": ("fb.zip_code",),
    "phone_country_code": ("gg.phone_country_code",),
}


def match(left: list, right: list, left_key, right_key) -> tuple[list, list]:
    """Pairs of rows with equal keys, ``None`` for a left row without any; and the unmatched right rows."""
    places = collections.defaultdict(list)
    for k, row in enumerate(right):
        if None not in right_key(row):
            places[right_key(row)].append(k)
    pairs, used = [], set()
    for row in left:
        found = places.get(left_key(row), [])
        used.update(found)
        pairs += [(row, right[k]) for k in found] or [(row, None)]
    return pairs, [row for k, row in enumerate(right) if k not in used]


def values(*names):
    return lambda row: tuple((row or {}).get(n) for n in names)


def first(row: dict, names: tuple[str, ...]):
    return next((v for s, _, c in (n.partition(".") for n in names) if (v := (row[s] or {}).get(c)) is not None), None)


def link(listing: list[dict], social: list[dict], website: list[dict]) -> list[dict]:
    place = values("domain", "country_code", "country_name", "city")
    pairs, rest = match(listing, social, place, place)
    pairs += [(None, f) for f in rest]
    triples, rest = match(pairs, website, lambda p: values("domain", "country_name", "city")(p[0]), values("root_domain", "main_country", "main_city"))
    rows = [{"gg": g, "fb": f, "wb": w} for (g, f), w in triples] + [{"gg": None, "fb": None, "wb": w} for w in rest]
    named = [r for r in rows if first(r, ("gg.name", "fb.name", "wb.legal_name")) is not None]
    return [
        {c: first(r, RENAMED.get(c, (c.replace("_", ".", 1),))) for c in CANDIDATE_COLUMNS}
        | {"g_present": r["gg"] is not None, "f_present": r["fb"] is not None, "w_present": r["wb"] is not None}
        for r in named]


def link_strictly(listing: list[dict], social: list[dict], website: list[dict]) -> list[dict]:
    place = values("domain", "region_code", "country_code", "city")
    pairs, _ = match(listing, social, place, place)
    triples, _ = match(pairs, website, lambda p: values("domain", "region_name", "country_name", "city")(p[0]),
                       values("root_domain", "main_region", "main_country", "main_city"))
    empty = [dict.fromkeys(rows[0] if rows else ()) for rows in (social, website)]
    return [g | {f"f_{k}": v for k, v in (f or empty[0]).items()} | {f"w_{k}": v for k, v in (w or empty[1]).items()} for (g, f), w in triples]


def sources(con) -> list[list[dict]]:
    out = []
    for name in ("listing", "social", "website"):
        cursor = con.execute(f"SELECT * FROM {name}")
        names = [d[0] for d in cursor.description]
        out.append([dict(zip(names, r)) for r in cursor.fetchall()])
    return out


def add_links(con) -> None:
    """Add the tables ``linked_candidates`` and ``strict_links`` of the connection's sources."""
    rows = sources(con)
    schema = pa.schema([*((c, pa.string()) for c in CANDIDATE_COLUMNS), *((f"{s}_present", pa.bool_()) for s in "gfw")])
    con.register("linked_candidates", pa.Table.from_pylist(link(*rows), schema))
    strict = link_strictly(*rows)
    if strict:
        con.register("strict_links", pa.Table.from_pylist(strict, pa.schema([(c, pa.string()) for c in strict[0]])))
