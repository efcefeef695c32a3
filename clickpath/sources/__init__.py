"""Typed readers for the stored tables and the ad-click feed."""

from clickpath.sources.tables import (
    read_actions,
    read_ad_feed,
    read_blocklist,
    read_cities,
    read_products,
    read_tasks,
    read_users,
    scan_actions,
    table_path,
)

__all__ = ["read_actions", "read_users", "read_products", "read_cities", "read_ad_feed",
           "read_blocklist", "read_tasks", "scan_actions", "table_path"]
