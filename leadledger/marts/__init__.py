"""The campaign mart, the criterion mart and the dashboard metrics derived from them."""
