from drillframe.cli import main
from drillframe.llm.commands import COMMANDS

main(commands=COMMANDS)
