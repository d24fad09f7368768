from cinelake.cli import main
from cinelake.llm import queries

main(modules=[queries])
