"""Typed readers for the warehouse tables and the text inputs."""
