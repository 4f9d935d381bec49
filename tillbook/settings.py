"""Shop-wide defaults shared by the jobs.

The ledger stores every ``created_at`` as a zone-less UTC timestamp; reports
bucket by the shop's local wall time.
"""

# Time zone of the shop; every "local" date, hour and month is taken in it.
SHOP_TIME_ZONE = "Asia/Jakarta"

# Reporting clock the scheduled jobs use unless a caller passes another one
# (local wall time of the shop).
REPORT_AS_OF = "2025-11-20 12:00:00"

# Default shop settings: display name and description on receipts and screens.
DEFAULT_APP_NAME = "Toko Default"
DEFAULT_APP_DESCRIPTION = "Kasir toko"

# Allowed page sizes of the reports; any other value falls back to the default.
BEST_SELLER_LIMITS = (5, 10, 20, 50, 100)
BEST_SELLER_DEFAULT_LIMIT = 10
RECOMMENDATION_LIMITS = (4, 8, 12, 16, 20)
RECOMMENDATION_DEFAULT_LIMIT = 4
REPORT_MODES = ("daily", "weekly", "monthly", "yearly")
DEFAULT_REPORT_MODE = "monthly"
HISTORY_PAGE_LIMIT = 50
AUDIT_PAGE_DEFAULT = 200
AUDIT_PAGE_MAX = 1000
EXPORT_ROW_LIMIT = 100_000

# Payment methods the ledger accepts: cash and QR payment.
PAYMENT_METHODS = ("tunai", "qris")
DEFAULT_PAYMENT_METHOD = "tunai"

# User roles.
ROLES = ("admin", "user")

# Status labels shown for finalized and draft sales.
STATUS_FINAL = "Selesai"
STATUS_DRAFT = "Draft"
