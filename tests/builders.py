"""Small raw drops built in memory for behaviour tests.  All values are made up for the tests."""

from __future__ import annotations

from martwright.contracts import STORES, TRANSACTIONS

TX_COLUMNS = [*TRANSACTIONS.columns, "src_file"]
STORE_COLUMNS = [*STORES.columns, "src_file"]

BATCH_1 = "transactions_2024-03-16_00-00-05"
BATCH_2 = "transactions_2024-03-17_00-00-05"


def tx_row(invoice, line, product, store, time, qty, total, batch=BATCH_1, **extra):
    values = {
        "trn_invc_id": invoice, "trn_line": str(line), "cstmr_id": "1", "trn_prd_id": str(product),
        "trn_size": "M", "trn_clr": "Red", "trn_unit_prc": "10.00", "trn_qty": str(qty), "trn_date": time,
        "trn_dscnt": "0.00", "trn_line_ttl": total, "str_id": str(store), "emply_id": "100",
        "trn_crncy": "USD", "trn_crncy_sbl": "$", "trn_sku": "SKU", "trn_type": "Sale",
        "trn_pymnt_mthd": "Cash", "trn_invc_ttl": None, "src_file": f"{batch}/part-00000.csv",
    }
    values.update(extra)
    return tuple(values[c] for c in TX_COLUMNS)


def store_row(store, staff, lat, lon, batch="stores_2024-01-01_00-00-00"):
    values = {"str_id": str(store), "str_cntry": "Country", "str_city": f"City{store}", "str_name": f"Store {store}",
              "str_emply_num": None if staff is None else str(staff), "str_zip_cd": "01234",
              "str_lat": lat, "str_lon": lon, "src_file": f"{batch}/part-00000.csv"}
    return tuple(values[c] for c in STORE_COLUMNS)


def text_schema(columns):
    return ", ".join(f"{c} string" for c in columns)
