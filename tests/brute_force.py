"""Plain sequential versions of the batch jobs, to check the distributed ones.

They walk the batches one at a time in ascending order, holding the state in
Python sets, exactly as the rules are stated.
"""

from __future__ import annotations

import pandas as pd


def _none(v):
    return None if pd.isna(v) else v


def order_batches(batch_orders: pd.DataFrame, batch_items: pd.DataFrame,
                  orders: pd.DataFrame, items: pd.DataFrame, products: pd.DataFrame,
                  customers: pd.DataFrame):
    order_ids = set(orders["order_id"].dropna())
    item_ids = set(items["item_id"].dropna())
    product_ids = set(products["product_id"].dropna())
    customer_ids = set(customers["customer_id"].dropna())
    stock = {r.product_id: _none(r.stock_qty) for r in products.itertuples()}
    decisions = {}
    batches = sorted(set(batch_orders["batch_no"]) | set(batch_items["batch_no"]))
    for b in batches:
        bo = batch_orders[batch_orders["batch_no"] == b]
        bi = batch_items[batch_items["batch_no"] == b]
        ok = True
        oids = list(bo["order_id"])
        if len(set(oids)) != len(oids) or any(o in order_ids for o in oids):
            ok = False
        if any(_none(c) is not None and c not in customer_ids for c in bo["customer_id"]):
            ok = False
        iids = list(bi["item_id"])
        if len(set(iids)) != len(iids) or any(i in item_ids for i in iids):
            ok = False
        for r in bi.itertuples():
            o = _none(r.order_id)
            if o is not None and o not in order_ids and o not in set(oids):
                ok = False
            p = _none(r.product_id)
            if p is not None and p not in product_ids:
                ok = False
        if ok:
            order_ids.update(oids)
            item_ids.update(iids)
            for r in bi.itertuples():
                p = _none(r.product_id)
                q = _none(r.quantity)
                if p is not None and q is not None and stock.get(p) is not None:
                    stock[p] = stock[p] - q
        decisions[b] = (ok, len(bo) if ok else 0, len(bi) if ok else 0)
    return decisions, stock


def signup_batches(signups: pd.DataFrame, customers: pd.DataFrame, max_len: int = 100):
    ids = set(customers["customer_id"].dropna())
    emails = set(customers["email"].dropna())
    out = {}
    for b in sorted(set(signups["batch_no"])):
        rows = signups[signups["batch_no"] == b]
        id_counts = rows["customer_id"].dropna().value_counts()
        email_counts = rows["email"].dropna().value_counts()
        failed = 0
        for r in rows.itertuples():
            cid, email = _none(r.customer_id), _none(r.email)
            bad = (cid is None or cid in ids or id_counts.get(cid, 0) > 1
                   or email is None or len(email) > max_len or email in emails
                   or email_counts.get(email, 0) > 1)
            failed += bad
        accepted = failed == 0
        if accepted:
            ids.update(rows["customer_id"])
            emails.update(rows["email"])
        out[b] = (accepted, len(rows), 0 if accepted else failed)
    return out
