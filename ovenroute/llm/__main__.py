from ovenroute.cli import main
from ovenroute.llm.queries import QUERIES

main(queries={query.__name__: query for query in QUERIES})
