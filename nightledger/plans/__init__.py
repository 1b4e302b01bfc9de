"""Layered models: staging, intermediate and mart, and the builds that run them."""
