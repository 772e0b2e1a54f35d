"""A stand-in for the quote service's transport; every response here is made up for the tests."""

import json


def reply(url, params):
    symbols = params["symbol"].split(",")
    if "FAIL" in symbols:
        return 503, None
    n = int(params["outputsize"])
    return 200, json.dumps(
        {
            s: {
                "meta": {"symbol": s, "interval": params["interval"]},
                "status": "ok",
                "values": [
                    {"datetime": f"2024-07-{d:02d}", "open": "1.00000", "high": "2.00000",
                     "low": "0.50000", "close": "1.50000", "volume": "100"}
                    for d in range(n, 0, -1)
                ],
            }
            for s in symbols
        }
    )
