"""Data dictionary for the marts. Descriptions are stored with the tables as column comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Descriptions apply to every mart unless overridden by a "table.column" entry.
GLOSSARY = {
    # Calendar
    "date_day": "The day.",
    "year_number": "Calendar year.",
    "quarter_number": "Quarter of the year, 1 to 4.",
    "month_number": "Month of the year, 1 to 12.",
    "year_month": "Year and month, such as 2025-04.",
    "month_short_name": "Three-letter month name.",
    "iso_week": "ISO week; the first days of January may be in week 52 or 53.",
    "day_of_month": "Day of the month, from 1.",
    "day_of_week": "0 for Sunday to 6 for Saturday.",
    "day_name": "Weekday name, padded with spaces to nine characters.",
    "is_weekend": "Whether the day is a Saturday or Sunday.",
    "month_start_date": "First day of the month.",
    "quarter_start_date": "First day of the quarter.",
    "year_start_date": "First day of the year.",
    # Customers
    "customer_id": "The customer's account.",
    "email": "Email address in lower case, without outer spaces.",
    "first_name": "First name in title case.",
    "last_name": "Last name in title case.",
    "full_name": "First and last name; null if either is missing.",
    "country_code": "Country code in upper case.",
    "city": "City in title case.",
    "signup_date": "Day the account was opened.",
    "signup_ts": "Time the account was opened.",
    "acquisition_channel": "Marketing channel that won the customer, or 'unknown'.",
    "is_active": "Whether the source system marks the record as active.",
    "first_order_date": "Day of the first completed order.",
    "cohort_month": "First day of the month of the first completed order.",
    "lifetime_orders": "Number of completed orders.",
    "lifetime_revenue": "Grand total of all completed orders.",
    "lifetime_margin": "Line revenue less line cost over all completed orders.",
    "lifetime_refunded": "Grand total of all refunded orders.",
    "last_order_ts": "Time of the latest completed order.",
    "customer_segment": "active, at_risk, churned or never_purchased, by the time since the latest order.",
    "recency_days": "Days from the latest completed order to the as-of date.",
    "frequency": "Number of completed orders.",
    "monetary": "Grand total of all completed orders.",
    "r_score": "Recency quintile, 1 to 5.",
    "f_score": "Frequency quintile, 1 to 5.",
    "m_score": "Monetary quintile, 1 to 5.",
    "rfm_score": "The three quintiles as the digits of one number.",
    "rfm_segment": "Label for the combination of quintiles.",
    "months_since_first_order": "Calendar months since the cohort's month.",
    "active_customers": "The cohort's customers with a completed order in that month.",
    "cohort_revenue": "Grand total of the cohort's completed orders in that month.",
    # Products
    "product_id": "The catalogue product.",
    "sku": "Stock-keeping unit.",
    "product_name": "Name as in the catalogue.",
    "category_id": "The product's category.",
    "category_name": "Name of the category; null if it is unknown.",
    "parent_category_name": "Name of the category's direct parent, or its own if it has none.",
    "unit_price": "Present list price of one unit.",
    "unit_cost": "Present cost of one unit.",
    "unit_margin": "List price less cost.",
    "dim_products.margin_pct": "Unit margin as a fraction of the price; 0 unless the price is positive.",
    "created_at": "Time the product entered the catalogue.",
    "updated_at": "Time the source system last changed the product.",
    "units_sold_lifetime": "Units in all completed orders.",
    "revenue_lifetime": "Line revenue in all completed orders.",
    "margin_lifetime": "Line revenue less line cost in all completed orders.",
    "last_sold_at": "Time of the latest completed order with the product.",
    "product_velocity": "fast_mover, slow_mover, dead_inventory or never_sold, by the time since the latest sale.",
    # Orders
    "order_id": "The order.",
    "order_ts": "Time the order was placed.",
    "order_date": "Day the order was placed.",
    "order_status": "Status in lower case.",
    "order_channel": "Sales channel in lower case, or 'unknown'.",
    "currency": "Currency of the order's amounts.",
    "primary_payment_method": "Method of a captured payment; the last by name if there are several.",
    "subtotal_amount": "Goods value on the order header.",
    "shipping_amount": "Shipping charged.",
    "tax_amount": "Tax charged.",
    "discount_amount": "Discount given.",
    "gross_revenue": "Grand total charged, including shipping and tax.",
    "items_quantity": "Units on the order's lines; null without lines.",
    "items_count": "Number of lines; null without lines.",
    "items_revenue": "Revenue of the order's lines; null without lines.",
    "items_cost": "Cost of the order's lines; null without lines.",
    "gross_margin": "Line revenue less line cost; null without lines.",
    "margin_pct": "Margin as a fraction of line revenue; 0 unless that is positive.",
    "customer_order_type": "'new' on the day of the customer's first completed order, otherwise 'repeat'.",
    "is_completed": "Whether the order is paid, shipped or delivered.",
    "is_cancelled": "Whether the order is cancelled.",
    "is_refunded": "Whether the order is refunded.",
    "shipped_at": "Time the first parcel left.",
    "delivered_at": "Time the first parcel arrived.",
    "transit_days": "Mean days in transit of the order's delivered parcels.",
    # Order lines
    "order_item_id": "The order line.",
    "quantity": "Units on the line.",
    "fct_order_items.unit_price": "Price of one unit at the time of sale.",
    "fct_order_items.unit_cost": "Cost of one unit at the time of sale.",
    "line_revenue": "Amount charged for the line.",
    "line_cost": "Unit cost times quantity.",
    "line_margin": "Line revenue less line cost.",
    # Revenue and margin
    "orders_count": "Number of completed orders.",
    "unique_customers": "Distinct customers behind those orders; it cannot be added across rows.",
    "new_customer_orders": "Completed orders placed on the customer's first day.",
    "repeat_customer_orders": "All other completed orders.",
    "units_sold": "Units in completed orders.",
    "net_item_revenue": "Line revenue of completed orders, without shipping and tax.",
    "discounts": "Discounts given on completed orders.",
    "shipping": "Shipping charged on completed orders.",
    "tax": "Tax charged on completed orders.",
    "fct_revenue_daily.margin_pct": "Gross margin as a fraction of gross revenue; 0 unless that is positive.",
    "average_order_value": "Gross revenue per completed order.",
    "revenue": "Line revenue of completed orders.",
    "cost": "Line cost of completed orders.",
    "margin": "Revenue less cost.",
    # Payments
    "payment_date": "Day of the payment, or the as-of date for undated attempts.",
    "payment_method": "Payment method in lower case.",
    "attempt_count": "Payment records in any status.",
    "captured_count": "Captured payments.",
    "failed_count": "Failed attempts.",
    "refunded_count": "Refunds.",
    "captured_amount": "Amount captured.",
    "refunded_amount": "Amount refunded.",
    "capture_rate": "Captured payments as a fraction of all records.",
    # Web traffic
    "session_date": "Day the session started.",
    "utm_source": "Traffic source in lower case; 'direct' for an untagged session.",
    "utm_medium": "Campaign medium in lower case; 'none' for an untagged session.",
    "utm_campaign": "Campaign in lower case; 'none' for an untagged session.",
    "device": "Device type in lower case, or 'unknown'.",
    "sessions": "Number of sessions, with or without events.",
    "product_views": "Sessions that viewed a product.",
    "add_to_carts": "Sessions that added to the cart.",
    "checkouts": "Sessions that started the checkout.",
    "purchases": "Sessions with a purchase.",
    "pdp_rate": "Product views per session.",
    "atc_rate": "Carts per product view; null without product views.",
    "checkout_rate": "Checkouts per cart; null without carts.",
    "purchase_rate": "Purchases per checkout; null without checkouts.",
    "session_to_purchase_rate": "Purchases per session.",
    "attributed_revenue": "Grand total of the credited orders. Orders without a session are 'unattributed'.",
    "attributed_margin": "Line revenue less line cost of the credited orders.",
}


def with_column_comments(table: str, df: DataFrame) -> DataFrame:
    """Attach glossary descriptions to ``df`` as column comments. Raise ``KeyError`` if a column has no entry."""
    comments = {
        column: GLOSSARY.get(f"{table}.{column}") or GLOSSARY[column]
        for column in df.columns
    }
    return df.select(
        *(
            F.col(name).alias(name, metadata={"comment": text})
            for name, text in comments.items()
        )
    )
