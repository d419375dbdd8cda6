"""Loading sheet exports into the cart table.

``cells`` types the text cells of exported sheet lines and lists the cells
that fail; ``merge`` stages each export and inserts the carts whose key the
table lacks, recording each merged export in a ledger so that a stopped run
can be restarted without losing or doubling rows; ``dimensions`` loads the
customer and product tables under their declared schemas.
"""
