"""custlens: customer analytics on Spark.

Per-market extracts of customer addresses, invoice lines, emails, advertising contacts,
email preferences and customer groups become a customer-by-order sales table, an RFM
segmentation, quality and sales reports, streaming tables and model scores. See
``custlens.plans`` for the jobs and reports and ``custlens.streaming`` for the streams.
"""
