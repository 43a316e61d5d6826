"""Attribution of leads to campaigns, cabinets and projects (housing developments)."""
