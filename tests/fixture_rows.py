"""A seven-line sales export invented for the tests.

The rows cover unpadded dates, a leap day, a shipment past the calendar, a
leading-zero postal code, quoted commas and quotes, half-up rounding, a majority and
a tied product name, tied customers, zero sales and month gaps.
"""

from __future__ import annotations

HEADER = (
    "row_id,order_id,order_date,ship_date,ship_mode,customer_id,customer_name,segment,country,city,"
    "state,postal_code,region,product_id,category,sub_category,product_name,sales,quantity,discount,profit"
)

# Made-up lines, one string per CSV record.
LINES = [
    '1,O-1,1/3/2014,1/7/2014,Ground,C1,Acme,Corporate,US,Alton,Maine,04401,East,P1,Furniture,Chairs,"Chair, oak",100,2,0,20',
    '2,O-1,1/3/2014,1/7/2014,Ground,C1,Acme,Corporate,US,Alton,Maine,04401,East,P2,Office,Paper,"Pad 8"" ruled",10.00005,1,0.2,-2',
    '3,O-2,02/10/2014,02/12/2014,Air,C2,Birch,Consumer,US,Bend,Oregon,97701,West,P1,Furniture,Chairs,"Chair, oak",200,4,0.1,30',
    "4,O-3,1/15/2015,1/18/2015,Ground,C1,Acme,Corporate,US,Bend,Oregon,97701,West,P1,Furniture,Chairs,Armchair,150,3,0,45",
    "5,O-4,2/29/2016,3/2/2016,Air,C3,Cedar,Consumer,US,Alton,Maine,04401,East,P3,Tech,Phones,Phone B,50,1,0,5",
    "6,O-5,6/1/2016,6/3/2016,Ground,C4,Dune,Home,US,Cody,Wyoming,82414,West,P3,Tech,Phones,Phone A,0,1,0.8,-8",
    '7,O-6,12/30/2017,1/4/2018,Ground,C5,Elm,Home,US,Bend,Oregon,97701,West,P2,Office,Paper,"Pad 8"" ruled",50,5,0,10',
]


def write_csv(folder: str, lines=None, name: str = "export.csv") -> str:
    """Write a header CSV of `lines` (default: all seven) into `folder`; returns its path."""
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(HEADER + "\n")
        for line in LINES if lines is None else lines:
            f.write(line + "\n")
    return path


def replace_field(line: str, index: int, value: str) -> str:
    """`line` with its unquoted field `index` replaced (fields before it must be unquoted)."""
    head = line.split(",")
    head[index] = value
    return ",".join(head)
