"""receiptflow: a Spark-native ledger and analytics engine for warehouse receipts on dairy goods.

Milk and dairy products are deposited as lots with a custodian, a receipt is issued per lot,
cash advances are lent against receipts, buyers settle sale contracts, goods are released and
disputes are filed. Every rule of that workflow is expressed here as a DataFrame -> DataFrame job
over whole tables (or streams), so it runs the same on a laptop and on a large cluster.

Subpackages:
    sources    reading ledger tables (Parquet, headed CSV) and exporting them
    functions  column expressions: time parsing, scan parsing, scores, ids, payloads
    operators  read-side views, reports, audit jobs and the command workflows
    plans      multi-step jobs that chain operators (the whole command log, table writers)
    streaming  Structured Streaming versions of the audit, status, scan and command jobs
"""

from receiptflow.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
