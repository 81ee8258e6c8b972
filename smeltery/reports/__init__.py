"""Sales, product, customer and fulfilment reports, built on the star schema or silver layer."""
