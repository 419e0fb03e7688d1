"""Plain sequential implementations of the order-dependent store rules, for tests.

These walk the whole feed one row at a time in ``seq`` order on one machine,
exactly as the store's triggers would, and serve as the reference that the
distributed Spark jobs must reproduce.
"""

from __future__ import annotations

import os

import pandas as pd


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def replay(root: str) -> dict[int, tuple]:
    """seq -> (kind, accepted, reason, movie_id, status_after) for the whole till feed."""
    till = load(root, "till_events").drop_duplicates().sort_values("seq")
    movies = load(root, "movies")
    status = {int(m): (s.lower() if isinstance(s, str) else None) for m, s in zip(movies.movie_id, movies.status)}
    in_rentals = set(load(root, "rentals").rental_id.dropna().astype(int))
    in_payments = set(load(root, "payments").rental_id.dropna().astype(int))
    opened, paid, out = set(), set(), {}
    for r in till.itertuples(index=False):
        kind = r.kind.strip().lower() if isinstance(r.kind, str) else None
        m, rid = int(r.movie_id), int(r.rental_id)
        cur = status.get(m)
        reason = None
        if kind not in ("checkout", "returned", "lost"):
            reason = "bad_kind"
        elif _none(r.scanned_at) is None:
            reason = "no_time"
        elif kind == "checkout":
            if cur in ("rented", "lost"):
                reason = "unavailable"
            elif rid in in_rentals or rid in opened:
                reason = "duplicate_rental"
        else:
            if rid not in in_rentals and rid not in opened:
                reason = "unknown_rental"
            elif rid in in_payments or rid in paid:
                reason = "already_paid"
        if reason is None:
            if kind == "checkout":
                opened.add(rid)
                status[m] = "rented"
            else:
                paid.add(rid)
                status[m] = "in stock" if kind == "returned" else "lost"
        out[int(r.seq)] = (kind, reason is None, reason, m, status.get(m))
    return out


def checkouts(root: str, day=None) -> dict[int, tuple]:
    """seq -> (rental_id, movie_id, accepted, reason) for the feed's checkout scans."""
    till = load(root, "till_events").drop_duplicates()
    till = till[till.kind.fillna("").str.strip().str.lower() == "checkout"].sort_values("seq")
    if day is not None:
        till = till[pd.to_datetime(till.scanned_at).dt.date == day]
    rates = dict(zip(load(root, "rental_rates").rental_rate_id, load(root, "rental_rates").movie_id))
    movies = load(root, "movies")
    status = {int(m): s for m, s in zip(movies.movie_id, movies.status)}
    renters = set(load(root, "renters").customer_id)
    staff = set(load(root, "staff").employee_id)
    stored = set(load(root, "rentals").rental_id)
    taken_rentals, taken_copies, out = set(), set(), {}
    for r in till.itertuples(index=False):
        rate = _none(r.rental_rate_id)
        movie = rates.get(int(rate)) if rate is not None else None
        movie = None if movie is None or pd.isna(movie) else int(movie)
        copy = movie if movie in status else None
        st = status.get(copy) if copy is not None else None
        cust = _none(r.customer_id)
        if _none(r.scanned_at) is None:
            reason = "no_time"
        elif cust is None or int(cust) not in renters:
            reason = "unknown_customer"
        elif int(r.employee_id) not in staff:
            reason = "unknown_employee"
        elif int(r.rental_id) in stored or int(r.rental_id) in taken_rentals:
            reason = "duplicate_rental"
        elif isinstance(st, str) and st.lower() in ("rented", "lost"):
            reason = "unavailable"
        elif copy is not None and copy in taken_copies:
            reason = "same_copy"
        else:
            reason = None
            taken_rentals.add(int(r.rental_id))
            if copy is not None:
                taken_copies.add(copy)
        out[int(r.seq)] = (int(r.rental_id), movie, reason is None, reason)
    return out


def change_merge(root: str, rentals: dict | None = None) -> tuple[dict, dict]:
    """Ordered merge of the change feed: (seq -> (table, action, applied, reason), seq -> audit row).

    ``rentals``, if given, is filled with the rentals the merge leaves.
    """
    ch = load(root, "row_changes").sort_values("seq")
    rentals = {} if rentals is None else rentals
    for r in load(root, "rentals").drop_duplicates().itertuples(index=False):
        rentals[int(r.rental_id)] = (r.rental_rate_id, r.customer_id)
    payments = set(load(root, "payments").rental_id)
    rate_movie = dict(zip(load(root, "rental_rates").rental_rate_id, load(root, "rental_rates").movie_id))
    verdicts, audit = {}, {}
    for c in ch.itertuples(index=False):
        tbl = c.table_name.lower()
        if tbl not in ("rental", "payment"):
            continue
        act = c.action.lower()
        old_img = c.old_rental if tbl == "rental" else c.old_payment
        new_img = c.new_rental if tbl == "rental" else c.new_payment
        old_img, new_img = old_img or {}, new_img or {}
        old, new = old_img.get("rental_id"), new_img.get("rental_id")
        table = rentals if tbl == "rental" else payments
        img = new_img if act == "update" else old_img
        if act in ("update", "delete"):
            if tbl == "rental":
                cust, mv = img.get("customer_id"), rate_movie.get(img.get("rental_rate_id"))
            else:
                state = rentals.get(img.get("rental_id"))
                cust = state[1] if state else None
                mv = rate_movie.get(state[0]) if state else None
            audit[int(c.seq)] = ("Rental" if tbl == "rental" else "Payment", act, c.changed_at,
                                 img.get("date_issued") if tbl == "rental" else img.get("date_returned"),
                                 img.get("employee_id"), cust, None if mv is None or pd.isna(mv) else int(mv))
        reason = None
        if act == "insert":
            if new is None:
                reason = "no_key"
            elif new in table:
                reason = "key_exists"
            elif tbl == "rental":
                table[new] = (new_img.get("rental_rate_id"), new_img.get("customer_id"))
            else:
                table.add(new)
        elif act == "update":
            if old is None or old not in table:
                reason = "no_such_row"
            elif new is None:
                reason = "no_key"
            elif new != old and new in table:
                reason = "key_exists"
            elif tbl == "rental":
                del table[old]
                table[new] = (new_img.get("rental_rate_id"), new_img.get("customer_id"))
            else:
                table.discard(old)
                table.add(new)
        else:
            if old is None or old not in table:
                reason = "no_such_row"
            elif tbl == "rental":
                del table[old]
                payments.discard(old)
            else:
                table.discard(old)
        verdicts[int(c.seq)] = ("Rental" if tbl == "rental" else "Payment", act, reason is None, reason)
    return verdicts, audit


def identity_groups(root: str) -> dict[int, tuple[int, int]]:
    """customer_id -> (group_id, group_size) by union-find over shared phone digits and emails."""
    import re

    renters = load(root, "renters")
    emails = load(root, "renter_emails")
    ids = set(int(c) for c in renters.customer_id)
    parent = {c: c for c in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for c, p in zip(renters.customer_id, renters.phone_number):
        digits = re.sub(r"[^0-9]", "", p) if isinstance(p, str) else ""
        if digits:
            key = ("p", digits)
            if key in first:
                union(first[key], int(c))
            else:
                first[key] = int(c)
    for c, e in zip(emails.customer_id, emails.email):
        if int(c) not in ids or not isinstance(e, str):
            continue
        key = ("e", e.strip().lower())
        if key in first:
            union(first[key], int(c))
        else:
            first[key] = int(c)
    roots = {c: find(c) for c in ids}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {c: (r, sizes[r]) for c, r in roots.items()}
