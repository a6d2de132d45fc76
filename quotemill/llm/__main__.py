from quotemill.cli import main
from quotemill.llm import jobs

main(program="quotemill.llm", modules=[jobs])
