"""Returns matched to sales against a plain queue for each customer and product.  All rows are made up."""

import random
from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta

from martwright.plans.returns import match_returns

SCHEMA = "trn_invc_id string, trn_line int, cstmr_id long, trn_prd_id long, trn_date timestamp_ntz, trn_qty int, trn_type string"


def queued(rows):
    out, queues = Counter(), defaultdict(deque)
    able = [r for r in rows if r[0] and r[1] is not None and r[5] and r[6].strip().lower() in ("sale", "return")]
    for invoice, line, customer, product, time, quantity, kind in sorted(able, key=lambda r: (r[4] or datetime.min, "return" in r[6].lower(), r[0], r[1])):
        units, known = abs(quantity), None not in (customer, product, time)
        queue = queues[customer, product] if known else deque()
        if "return" not in kind.lower():
            queue.extend([(invoice, line, time)] * units)
            continue
        for _ in range(units):
            sale = queue.popleft() if queue else (None, None, None)
            out[invoice, line, *sale[:2], customer, product, (time.date() - sale[2].date()).days if sale[2] else None] += 1
    return out


def test_matches_a_queue(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        time = None if rng.random() < 0.02 else datetime(2024, 1, 1) + timedelta(hours=6 * rng.randint(0, 300))
        back = rng.random() < 0.4
        rows.append((rng.choice([f"I{i}", f"É{i}"]), i % 3, rng.choice([1, 2, 3, None]), rng.choice([5, 6, 7, 8, None]), time,
                     rng.choice([1, 2, 3, -2, 0, None]), rng.choice([" return", "Return"]) if back else rng.choice(["Sale", "SALE ", "Other"])))
    rows += [(None, 1, 1, 5, datetime(2024, 1, 1), 1, "Sale"), ("X", None, 1, 5, datetime(2024, 1, 1), 1, "Return")]
    got = match_returns(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {(r.return_invc_id, r.return_line, r.sale_invc_id, r.sale_line, r.cstmr_id, r.trn_prd_id, r.days_between): r.units for r in got} == queued(rows)
    assert len(got) == len(queued(rows))
