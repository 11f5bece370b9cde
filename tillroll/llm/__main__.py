"""Entry point for ``python -m tillroll.llm``."""

from tillroll.llm.cli import main

main()
